WITH sizes(table_name, extract_date, rows_read, different) AS (
    SELECT 'product', extract_date, count(*), count(DISTINCT r) FROM src_product r GROUP BY ALL
    UNION ALL SELECT 'company', extract_date, count(*), count(DISTINCT r) FROM src_company r GROUP BY ALL
    UNION ALL SELECT 'customer', extract_date, count(*), count(DISTINCT r) FROM src_customer r GROUP BY ALL
    UNION ALL SELECT 'orders', extract_date, count(*), count(DISTINCT r) FROM src_orders r GROUP BY ALL
    UNION ALL SELECT 'price', extract_date, count(*), count(DISTINCT r)
              FROM (SELECT * EXCLUDE (row_id) FROM src_price) r GROUP BY ALL
), actions(table_name, extract_date, action) AS (
    SELECT 'product', extract_date, action FROM product_actions
    UNION ALL SELECT 'company', extract_date, action FROM company_actions
    UNION ALL SELECT 'customer', extract_date, action FROM customer_actions
    UNION ALL SELECT 'orders', extract_date, action FROM order_actions
    UNION ALL SELECT 'price', extract_date, action FROM price_actions
)
SELECT table_name, extract_date, rows_read, rows_read - different AS duplicates, different - count(action) AS rejected,
       count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged
FROM sizes LEFT JOIN actions USING (table_name, extract_date)
GROUP BY table_name, extract_date, rows_read, different

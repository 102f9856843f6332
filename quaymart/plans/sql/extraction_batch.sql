WITH newest AS (
    SELECT max(extract_date) AS as_of FROM (
        SELECT extract_date FROM src_product
        UNION ALL SELECT extract_date FROM src_company
        UNION ALL SELECT extract_date FROM src_customer
        UNION ALL SELECT extract_date FROM src_price
        UNION ALL SELECT extract_date FROM src_orders
    )
), landed(dataset, record_count) AS (
    SELECT 'product', count(*) FROM src_product WHERE extract_date = (FROM newest)
    UNION ALL SELECT 'company', count(*) FROM src_company WHERE extract_date = (FROM newest)
    UNION ALL SELECT 'customer', count(*) FROM src_customer WHERE extract_date = (FROM newest)
    UNION ALL SELECT 'price', count(*) FROM src_price WHERE extract_date = (FROM newest)
    UNION ALL SELECT 'orders', count(*) FROM src_orders WHERE extract_date = (FROM newest)
    UNION ALL SELECT 'orders_delta', count(*) FROM src_orders
              WHERE extract_date = (FROM newest) AND last_update_dt > extract_date - 2
    UNION ALL SELECT 'weblog', count(*) FROM log_lines
)
SELECT dataset, 1::BIGINT AS batch_id, 'COMPLETE' AS status, record_count FROM landed

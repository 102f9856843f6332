WITH grouped(table_name, extract_date, business_id, source_rows, distinct_rows) AS (
    SELECT 'product', extract_date, prod_id, count(*), count(DISTINCT r) FROM src_product r GROUP BY ALL
    UNION ALL
    SELECT 'company', extract_date, cu_id, count(*), count(DISTINCT r) FROM src_company r GROUP BY ALL
    UNION ALL
    SELECT 'customer', extract_date, do_id, count(*), count(DISTINCT r) FROM src_customer r GROUP BY ALL
)
SELECT table_name, extract_date, business_id, if(business_id IS NULL, 'null_key', 'duplicate_key') AS reject_reason,
       source_rows, distinct_rows
FROM grouped WHERE business_id IS NULL OR distinct_rows > 1

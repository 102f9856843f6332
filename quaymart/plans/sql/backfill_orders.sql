-- Open columns: order_key
WITH staged AS (
    SELECT DISTINCT try_cast(f[1] AS BIGINT) AS order_num, f[3] AS order_type, try_cast(f[4] AS BIGINT) AS buyer,
           try_cast(f[5] AS BIGINT) AS seller, try_cast(f[6] AS BIGINT) AS prod_id,
           try_cast(f[11] AS DATE) AS order_date, f[14] AS delivery_status,
           try_cast(f[8:10] AS DOUBLE[]) AS figures, try_cast([f[2], f[7]] AS BIGINT[]), f[12:13],
           try_cast(f[15:16] AS DATE[])
    FROM order_file_verdicts QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
)
SELECT order_num, order_type, buyer, seller, prod_id, order_date, delivery_status, total_amount, false AS backfilled
FROM loaded_orders
UNION ALL
SELECT order_num, order_type, buyer, seller, prod_id, order_date, delivery_status, figures[1] * figures[2], true
FROM (FROM staged WHERE order_num IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_num) = 1)
WHERE order_num NOT IN (SELECT order_num FROM loaded_orders)
  AND prod_id IN (SELECT prod_id FROM current_product) AND seller IN (SELECT cu_id FROM current_company)
  AND (order_type = 'COMPANY_PO' AND buyer IN (SELECT cu_id FROM current_company)
       OR order_type LIKE 'COMPANY_SALES' AND buyer IN (SELECT do_id FROM current_customer))

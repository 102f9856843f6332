WITH newest AS (
    SELECT max(extract_date) AS as_of FROM src_orders
), offered AS (
    SELECT DISTINCT * FROM src_orders
    WHERE order_num IS NOT NULL AND (extract_date < (FROM newest) OR last_update_dt > extract_date - 2)
), taken AS (
    SELECT * FROM (FROM offered QUALIFY count(*) OVER (PARTITION BY order_num, extract_date) = 1) o
    WHERE EXISTS (FROM current_product p WHERE p.prod_id = o.prod_id AND p.first_seen <= o.extract_date)
      AND EXISTS (FROM current_company s WHERE s.cu_id = o.seller AND s.first_seen <= o.extract_date)
      AND (order_type = 'COMPANY_PO'
               AND EXISTS (FROM current_company b WHERE b.cu_id = o.buyer AND b.first_seen <= o.extract_date)
           OR order_type LIKE 'COMPANY_SALES'
               AND EXISTS (FROM current_customer b WHERE b.do_id = o.buyer AND b.first_seen <= o.extract_date))
)
SELECT order_num, prod_id, order_date, delivery_status, qty * unit_price AS total_amount,
       min(extract_date) OVER (PARTITION BY order_num)::TIMESTAMP AS rcd_insert_dt,
       extract_date = (FROM newest) AS in_delta
FROM taken QUALIFY extract_date = max(extract_date) OVER (PARTITION BY order_num)

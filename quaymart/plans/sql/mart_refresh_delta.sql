-- Reads extract files: yes
WITH extracted AS (
    SELECT day_no AS batch_id, false AS is_final, o.* FROM src_orders o JOIN batch_days ON day = extract_date
    WHERE day_no = 1 OR last_update_dt > extract_date - 2
    UNION
    SELECT day_no + 1, true, o.* FROM src_orders o JOIN batch_days ON day = extract_date WHERE is_last
), taken AS (
    SELECT batch_id, is_final, order_num, delivery_status, qty * unit_price AS amount,
           row(parent_order_num, order_type, buyer, seller, prod_id, ordered_by, qty, unit_price, order_date,
               shipping_address, delivery_contact, delivery_status, delivered_date) AS compared
    FROM (FROM extracted WHERE order_num IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_num, batch_id) = 1) o
    WHERE EXISTS (FROM current_product p WHERE p.prod_id = o.prod_id AND p.first_seen <= o.extract_date)
      AND EXISTS (FROM current_company s WHERE s.cu_id = o.seller AND s.first_seen <= o.extract_date)
      AND (order_type = 'COMPANY_PO'
               AND EXISTS (FROM current_company b WHERE b.cu_id = o.buyer AND b.first_seen <= o.extract_date)
           OR order_type LIKE 'COMPANY_SALES'
               AND EXISTS (FROM current_customer b WHERE b.do_id = o.buyer AND b.first_seen <= o.extract_date))
)
SELECT order_num, earlier.delivery_status AS delta_status, earlier.amount AS delta_amount,
       later.delivery_status, later.amount AS total_amount,
       CASE WHEN earlier.batch_id IS NULL THEN 'inserted'
            WHEN earlier.compared IS DISTINCT FROM later.compared THEN 'updated' ELSE 'unchanged' END AS recovery
FROM (FROM taken QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_num)) later
LEFT JOIN (FROM taken WHERE NOT is_final QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_num)) earlier
USING (order_num)

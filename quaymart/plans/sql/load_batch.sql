-- Reads extract files: yes
WITH runs AS (
    SELECT day_no + is_last::INT AS batch_id, table_name, day AS as_of, day AS known_through, is_last
    FROM batch_days, unnest(['product', 'company', 'customer', 'price', 'orders', 'weblog']) loads(table_name)
    UNION ALL
    SELECT day_no, 'orders', day, day - 1, false FROM batch_days WHERE is_last
), taken_orders AS (
    SELECT batch_id, order_num,
           row(parent_order_num, order_type, buyer, seller, prod_id, ordered_by, qty, unit_price, order_date,
               shipping_address, delivery_contact, delivery_status, delivered_date) AS compared
    FROM sound_orders o JOIN runs ON as_of = extract_date AND table_name = 'orders'
    WHERE EXISTS (FROM current_product p WHERE p.prod_id = o.prod_id AND p.first_seen <= known_through)
      AND EXISTS (FROM current_company s WHERE s.cu_id = o.seller AND s.first_seen <= known_through)
      AND (order_type = 'COMPANY_PO'
               AND EXISTS (FROM current_company b WHERE b.cu_id = o.buyer AND b.first_seen <= known_through)
           OR order_type LIKE 'COMPANY_SALES'
               AND EXISTS (FROM current_customer b WHERE b.do_id = o.buyer AND b.first_seen <= known_through))
), other_actions AS (
    SELECT 'product' AS table_name, extract_date AS as_of, action FROM product_actions
    UNION ALL SELECT 'company', extract_date, action FROM company_actions
    UNION ALL SELECT 'customer', extract_date, action FROM customer_actions
    UNION ALL SELECT 'price', extract_date, action FROM price_actions
    UNION ALL SELECT table_name, extract_date, 'rejected' FROM refused_rows WHERE table_name != 'orders'
    UNION ALL
    SELECT 'weblog', (SELECT max(day) FROM batch_days), if(hits.time IS NULL, 'rejected', 'inserted')
    FROM log_lines LEFT JOIN hits USING (file_name, line_no)
), actions AS (
    SELECT batch_id, table_name, action FROM other_actions JOIN runs USING (table_name, as_of)
    UNION ALL
    SELECT batch_id, 'orders', CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                                    WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated' END
    FROM taken_orders WINDOW history AS (PARTITION BY order_num ORDER BY batch_id)
    UNION ALL
    SELECT batch_id, 'orders', 'rejected'
    FROM (SELECT DISTINCT * FROM src_orders) JOIN runs ON as_of = extract_date AND table_name = 'orders'
    ANTI JOIN taken_orders USING (batch_id, order_num)
), counted AS (
    SELECT batch_id, table_name, as_of, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (action = 'rejected') AS rejected
    FROM runs LEFT JOIN actions USING (batch_id, table_name) GROUP BY ALL
)
SELECT *, sum(inserted + if(table_name = 'price', updated, 0)) OVER so_far::BIGINT AS row_count
FROM counted WINDOW so_far AS (PARTITION BY table_name ORDER BY batch_id)

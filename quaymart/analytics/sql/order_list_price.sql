SELECT o.order_num, o.unit_price, p.cu_id IS NOT NULL AS listed, p.unit_price AS list_price,
       o.unit_price / nullif(p.unit_price, 0) AS price_ratio
FROM current_orders o
LEFT JOIN sound_price p ON p.cu_id = o.seller AND p.prod_id = o.prod_id AND p.extract_date <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.order_num ORDER BY p.extract_date DESC) = 1

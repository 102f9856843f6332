SELECT order_num, extract_date, total_amount AS source_total, qty * unit_price AS total_amount FROM src_orders

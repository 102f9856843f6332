SELECT order_date, order_num, delivery_status, amount FROM current_orders ORDER BY order_date NULLS LAST, order_num

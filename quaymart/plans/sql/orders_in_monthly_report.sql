SELECT order_num, order_date, total_amount FROM loaded_orders
WHERE delivery_status = 'Delivered' AND year(order_date) = 2021

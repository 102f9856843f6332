-- Open columns: predicted_days
SELECT order_num, (delivered_date - order_date)::INT AS actual_days FROM current_orders
WHERE delivery_status = 'Delivered' AND delivered_date >= order_date AND order_date >= '2022-01-01'

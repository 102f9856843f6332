SELECT order_num, prod_id, delivery_status, total_amount, country FROM top_country_orders

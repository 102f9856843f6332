-- Open columns: order_key
SELECT order_num, seller, prod_id, delivery_status, total_amount, rcd_insert_dt FROM loaded_orders

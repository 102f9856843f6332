-- Open columns: order_key, buyer_key, seller_key, prod_key
SELECT * EXCLUDE (extract_date, action, amount) FROM loaded_orders
WHERE action = 'inserted' AND extract_date = (SELECT max(extract_date) FROM src_orders)

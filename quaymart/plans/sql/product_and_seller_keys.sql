-- Open columns: prod_key, seller_key
SELECT order_num, prod_id, seller FROM src_orders WHERE extract_date = (SELECT max(extract_date) FROM src_orders)

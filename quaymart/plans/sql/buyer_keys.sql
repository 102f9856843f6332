-- Open columns: buyer_key
SELECT order_num, order_type, buyer FROM src_orders WHERE extract_date = (SELECT max(extract_date) FROM src_orders)

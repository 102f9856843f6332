-- Open columns: buyer_key, prod_key, seller_key
SELECT * FROM vetted_orders
WHERE reject_reason IS NOT NULL AND extract_date = (SELECT max(extract_date) FROM src_orders)

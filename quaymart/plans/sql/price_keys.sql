-- Open columns: cu_key, prod_key
SELECT * FROM src_price WHERE extract_date = (SELECT max(extract_date) FROM src_price)

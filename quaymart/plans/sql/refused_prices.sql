-- Open columns: cu_key, prod_key
SELECT * FROM vetted_price
WHERE reject_reason IS NOT NULL AND extract_date = (SELECT max(extract_date) FROM src_price)

-- Open columns: row_key, cu_key, prod_key
SELECT * FROM loaded_price WHERE to_date = (SELECT max(extract_date) FROM src_price)::VARCHAR

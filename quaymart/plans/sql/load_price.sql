-- Open columns: row_key, cu_key, prod_key
SELECT * FROM loaded_price

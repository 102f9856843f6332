-- Open columns: prod_key
SELECT * EXCLUDE (extract_date, action) FROM loaded_product

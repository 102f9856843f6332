-- Open columns: do_key
SELECT * EXCLUDE (extract_date, action) FROM loaded_customer

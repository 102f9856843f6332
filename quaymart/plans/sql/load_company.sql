-- Open columns: cu_key
SELECT * EXCLUDE (extract_date, action) FROM loaded_company

-- Open columns: cu_key
SELECT * EXCLUDE (extract_date, action) FROM loaded_company
WHERE action = 'inserted' AND extract_date = (SELECT max(extract_date) FROM src_company)

SELECT * FROM src_orders
WHERE extract_date = (SELECT max(extract_date) FROM src_orders) AND last_update_dt > extract_date - 2

-- Open columns: do_key
SELECT do_id, first_seen = (SELECT max(extract_date) FROM src_customer) AS is_new FROM current_customer

SELECT * EXCLUDE (row_id) FROM src_price

SELECT * EXCLUDE (amount) REPLACE (qty * unit_price AS total_amount) FROM current_orders

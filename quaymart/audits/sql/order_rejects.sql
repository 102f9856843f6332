SELECT * EXCLUDE (copies) FROM vetted_orders WHERE reject_reason IS NOT NULL

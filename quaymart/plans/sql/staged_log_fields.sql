SELECT * EXCLUDE (line) FROM log_fields

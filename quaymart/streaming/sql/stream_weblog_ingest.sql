SELECT * EXCLUDE (line_no, line, used_device) FROM hits

SELECT file_name, line_no, line FROM log_lines WHERE NOT has_ten_fields

SELECT file_name, line FROM log_lines

SELECT file_name, count(*) AS lines FROM log_lines GROUP BY file_name

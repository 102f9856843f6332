SELECT file_name, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
FROM log_lines GROUP BY file_name

SELECT file_name, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (first_file < file_name) AS seen_before, seen_before >= 0.9 * line_count AS resent
FROM (SELECT *, min(file_name) OVER (PARTITION BY line) AS first_file FROM log_lines) GROUP BY file_name

SELECT file_name, line_no, if(has_ten_fields, 'bad_time', 'malformed') AS reject_reason, line
FROM log_lines ANTI JOIN hits USING (file_name, line_no)

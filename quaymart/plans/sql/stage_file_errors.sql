SELECT file_name, line_no, reason, if(reason = 'bad_value', unreadable, NULL) AS column_name, line
FROM order_file_verdicts WHERE reason IS NOT NULL

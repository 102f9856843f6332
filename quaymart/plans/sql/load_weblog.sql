SELECT * EXCLUDE (file_name, line_no, line, used_device),
       TIMESTAMP '2022-07-04' AS rcd_insert_dt, TIMESTAMP '2022-07-04' AS rcd_update_dt
FROM hits

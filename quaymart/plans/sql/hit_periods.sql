SELECT file_name, line_no, time, tz_offset, date_trunc('hour', time) AS hour_start, time::DATE AS log_date,
       strftime(time, '%Y%m%d') AS day_ky, strftime(time, '%Y%m') AS month_ky, monthname(time) AS month_desc,
       date_trunc('month', time)::DATE AS month_start_date, last_day(time) AS month_end_date,
       year(time) || '0' || quarter(time) AS quarter_ky, year(time)::INT AS year_ky,
       year(time) || if(month(time) <= 6, '01', '02') AS half_year_ky
FROM hits

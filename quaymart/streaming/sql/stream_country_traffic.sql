SELECT time::DATE AS log_date, country, count(*) AS hit_count
FROM (SELECT DISTINCT line, time, username FROM hits) JOIN parties ON login_name = username GROUP BY ALL

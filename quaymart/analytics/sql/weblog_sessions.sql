WITH marked AS (
    SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER in_order) > 1800, true) AS opens
    FROM hits WHERE username != '-'
    WINDOW in_order AS (PARTITION BY username ORDER BY time, file_name, line_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY time, file_name, line_no) AS session_no
    FROM marked
)
SELECT username, session_no, min(time) AS session_start, max(time) AS session_end, count(*) AS hit_count,
       count(DISTINCT ip) AS ip_count, first(request ORDER BY time, file_name, line_no) AS first_request,
       last(request ORDER BY time, file_name, line_no) AS last_request
FROM numbered GROUP BY username, session_no

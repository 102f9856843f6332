WITH marked AS (
    SELECT ip, time, coalesce(epoch(time) - epoch(lag(time) OVER (PARTITION BY ip ORDER BY time)) > 1800, true) AS opens
    FROM hits WHERE ip IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY time) AS session_no FROM marked
)
SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*) AS hit_count
FROM numbered GROUP BY ip, session_no

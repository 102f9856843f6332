WITH newest AS (
    FROM batch_log QUALIFY batch_id = max(batch_id) OVER (PARTITION BY phase)
)
SELECT j.phase, j.job_id, upper(j.job_name) AS job_name, coalesce(any_value(n.batch_id), 0) AS batch_id,
       max(coalesce(MAP {'COMPLETE': -1, 'RESTART': 1, 'STARTED': 2}[n.status], 0)) AS status_code,
       coalesce(max(n.bookmark), 'NULL') AS bookmark, min(n.bookmark) AS min_bookmark,
       CASE status_code WHEN 0 THEN 'start' WHEN 1 THEN 'resume' ELSE 'refuse' END AS next_action
FROM job_config j LEFT JOIN newest n ON n.phase = j.phase AND n.job_id = j.job_id
GROUP BY j.phase, j.job_id, upper(j.job_name)

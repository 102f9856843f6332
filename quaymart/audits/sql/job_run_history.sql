-- Floating point: median_seconds
WITH runs AS (
    SELECT phase, job_id, count(*) AS attempts, count(nullif(error_message, '')) AS errors,
           count(*) FILTER (status = 'COMPLETE') = count(*) AS complete,
           (epoch_us(max(end_tms)) - epoch_us(min(strt_tms))) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM batch_log WHERE batch_id IS NOT NULL AND job_id IS NOT NULL)
    GROUP BY phase, job_id, batch_id
)
SELECT phase, job_id, count(*) AS run_count, count(*) FILTER (attempts > 1) AS retried_count,
       count(*) FILTER (errors > 0) AS error_count, count(*) FILTER (complete) AS complete_count,
       median(seconds) FILTER (complete AND seconds >= 0) AS median_seconds,
       max(seconds) FILTER (complete AND seconds >= 0) AS max_seconds
FROM runs GROUP BY phase, job_id

WITH days AS (
    SELECT time::DATE AS log_date, count(*) AS hit_count, count(DISTINCT nullif(username, '-')) AS user_count,
           count(*) FILTER (regexp_full_match(status, '4\d\d')) AS client_errors,
           count(*) FILTER (regexp_full_match(status, '5\d\d')) AS server_errors,
           sum(if(regexp_full_match(size, '\d{1,12}'), try_cast(size AS BIGINT), 0))::BIGINT AS bytes_sent
    FROM hits GROUP BY ALL
)
SELECT *, server_errors >= 5 AND coalesce((
           SELECT d.server_errors * sum(b.hit_count) > 3 * sum(b.server_errors) * d.hit_count
           FROM days b WHERE d.log_date - b.log_date BETWEEN 1 AND 7
       ), false) AS error_spike
FROM days d

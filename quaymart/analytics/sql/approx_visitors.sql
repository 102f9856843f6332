-- Open columns: approx_ips, approx_users
WITH periods AS (
    SELECT unnest(['month', 'year', 'all']) AS period_type,
           unnest([strftime(time, '%Y%m'), strftime(time, '%Y'), 'ALL']) AS period_ky
    FROM hits
)
SELECT *, count(*) AS hit_count FROM periods GROUP BY ALL

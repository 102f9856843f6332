-- Floating point: median_days, p90_days
WITH timed AS (
    SELECT seller, delivery_status = 'Delivered' AS delivered,
           if(delivered AND delivered_date >= order_date, delivered_date - order_date, NULL) AS days
    FROM current_orders WHERE seller IS NOT NULL
)
SELECT seller, count(*) AS order_count, count(*) FILTER (delivered) AS delivered_count,
       delivered_count - count(days) AS bad_dates, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM timed GROUP BY seller

-- Open columns: p50, p90, p99
SELECT order_type, strftime(order_date, '%Y%m') AS month_ky, count(*) AS order_count
FROM current_orders WHERE amount IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL

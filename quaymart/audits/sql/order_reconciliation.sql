SELECT strftime(s.order_date, '%Y%m') AS month_ky, count(*) AS source_orders,
       count(*) - count(f.order_num) AS missing_orders,
       count(*) FILTER (f.extract_date < s.extract_date) AS stale_orders,
       coalesce(sum(try_cast(s.total_amount::VARCHAR AS DECIMAL(38, 4))), 0) AS source_total,
       coalesce(sum(f.amount), 0) AS mart_total
FROM current_orders s LEFT JOIN loaded_orders f ON f.order_num = s.order_num GROUP BY ALL

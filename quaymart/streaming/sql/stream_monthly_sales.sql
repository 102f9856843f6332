SELECT strftime(order_date, '%Y%m') AS month_ky, count(*) AS order_count, coalesce(sum(amount), 0) AS sales
FROM current_orders WHERE delivery_status = 'Delivered' AND order_date IS NOT NULL GROUP BY ALL

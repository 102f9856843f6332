SELECT last_day(order_date) AS month_end_date, strftime(order_date, '%Y%m') AS month_ky,
       strftime(order_date, '%Y %B') AS month,
       round(sum(amount) * 0.000001, 2)::DECIMAL(10, 2) AS monthly_sales_in_million
FROM loaded_orders WHERE delivery_status = 'Delivered' AND year(order_date) = 2021
GROUP BY ALL ORDER BY month_ky

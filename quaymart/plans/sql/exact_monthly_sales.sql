SELECT last_day(order_date) AS month_end_date, strftime(order_date, '%Y%m') AS month_ky,
       strftime(order_date, '%Y %B') AS month, sum(amount) AS sales
FROM loaded_orders WHERE delivery_status = 'Delivered' AND order_date BETWEEN '2019-01-01' AND '2028-12-28'
GROUP BY ALL

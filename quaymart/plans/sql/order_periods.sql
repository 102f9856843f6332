SELECT order_num, order_date, strftime(order_date, '%Y%m') AS month_ky, monthname(order_date) AS month_desc,
       printf('%d%02d', year(order_date), quarter(order_date)) AS quarter_ky,
       printf('%d%02d', year(order_date), (month(order_date) + 5) // 6) AS half_year_ky,
       year(order_date)::INT AS year_ky
FROM loaded_orders WHERE order_date BETWEEN '2019-01-01' AND '2028-12-28'

WITH sold AS (
    SELECT seller, amount, strftime(order_date, '%Y%m') AS m, year(order_date) || '0' || quarter(order_date) AS q,
           year(order_date) || '0' || (month(order_date) + 5) // 6 AS h, year(order_date)::VARCHAR AS y
    FROM current_orders WHERE delivery_status = 'Delivered' AND order_date BETWEEN '2019-01-01' AND '2028-12-28'
)
SELECT CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter' WHEN h IS NOT NULL THEN 'half'
            WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS period_type,
       coalesce(m, q, h, y, 'ALL') AS period_ky, count(*) AS order_count, count(DISTINCT seller) AS seller_count,
       coalesce(sum(amount), 0) AS sales
FROM sold GROUP BY GROUPING SETS (m, q, h, y, ()) HAVING count(*) > 0

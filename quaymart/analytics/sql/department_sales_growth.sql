WITH sold AS (
    SELECT department, date_trunc('month', order_date) AS month, amount
    FROM current_orders LEFT JOIN current_product USING (prod_id)
    WHERE delivery_status = 'Delivered' AND order_date BETWEEN '2019-01-01' AND '2022-07-04'
), grid AS (
    SELECT department, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM sold)) AS month
    FROM (SELECT DISTINCT department FROM sold)
), filled AS (
    SELECT g.department, g.month, coalesce(sum(amount), 0) AS sales
    FROM grid g LEFT JOIN sold s ON s.month = g.month AND s.department IS NOT DISTINCT FROM g.department GROUP BY ALL
)
SELECT f.department, strftime(f.month, '%Y%m') AS month_ky, f.sales,
       sum(f.sales) OVER (PARTITION BY f.department, year(f.month) ORDER BY f.month) AS ytd_sales,
       p.sales AS prior_year_sales
FROM filled f
LEFT JOIN filled p ON p.month = f.month - INTERVAL 1 YEAR AND p.department IS NOT DISTINCT FROM f.department

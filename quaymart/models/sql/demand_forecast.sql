-- Open columns: predicted_orders
WITH placed AS (
    SELECT department, order_date FROM described_orders WHERE department IS NOT NULL
), wanted AS (
    SELECT department, DATE '2022-05-30' + unnest(range(28))::INT AS order_date
    FROM (SELECT DISTINCT department FROM placed WHERE order_date < '2022-05-30')
)
SELECT department, order_date AS forecast_date, count(placed.department) AS actual_orders
FROM wanted LEFT JOIN placed USING (department, order_date) GROUP BY ALL

WITH kept AS (
    SELECT order_date, coalesce(delivered_date, DATE 'infinity') AS until, amount FROM current_orders
    WHERE delivered_date IS NOT NULL OR delivery_status IN ('Open', 'Shipped')
), days AS (
    SELECT unnest(generate_series(DATE '2019-01-01', DATE '2022-07-04', INTERVAL 1 DAY))::DATE AS backlog_date
)
SELECT backlog_date, count(order_date) AS open_orders, coalesce(sum(amount), 0) AS open_amount
FROM days LEFT JOIN kept ON order_date <= backlog_date AND backlog_date < until GROUP BY backlog_date

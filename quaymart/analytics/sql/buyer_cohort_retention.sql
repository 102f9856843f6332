WITH kept AS (
    SELECT order_type, buyer, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY order_type, buyer))::DATE AS cohort_month
    FROM current_orders
    WHERE order_type IN ('COMPANY_PO', 'COMPANY_SALES') AND buyer IS NOT NULL
      AND order_date BETWEEN '2019-01-01' AND '2022-07-04'
), cohorts AS (
    SELECT order_type, cohort_month, count(DISTINCT buyer) AS cohort_size FROM kept GROUP BY ALL
)
SELECT order_type, cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT buyer) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM kept JOIN cohorts USING (order_type, cohort_month) GROUP BY order_type, cohort_month, months_since, cohort_size

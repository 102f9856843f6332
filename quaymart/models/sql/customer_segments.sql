-- Open columns: segment
SELECT buyer, (DATE '2022-07-04' - max(order_date))::INT AS recency_days, count(*) AS order_count,
       coalesce(sum(amount), 0) AS spend
FROM current_orders
WHERE order_type = 'COMPANY_SALES' AND delivery_status = 'Delivered'
  AND order_date <= '2022-07-04' AND buyer IS NOT NULL
GROUP BY buyer

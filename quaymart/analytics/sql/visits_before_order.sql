SELECT order_num, login_name, count(time) AS hit_count, count(DISTINCT time::DATE) AS active_days, max(time) AS last_hit
FROM current_orders
JOIN parties ON party_id = buyer AND order_type = if(is_company, 'COMPANY_PO', 'COMPANY_SALES')
LEFT JOIN hits ON username = login_name AND time::DATE BETWEEN order_date - 7 AND order_date
WHERE login_name IS NOT NULL AND order_date IS NOT NULL GROUP BY order_num, login_name

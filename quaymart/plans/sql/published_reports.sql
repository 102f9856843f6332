SELECT 'v_top_devices' AS view_name, 'used_device,login_count' AS column_names,
       least(5, count(DISTINCT used_device)) AS row_count
FROM hits
UNION ALL
SELECT 'v_monthly_sales', 'month_end_date,month_ky,month,monthly_sales_in_million', count(DISTINCT month(order_date))
FROM loaded_orders WHERE delivery_status = 'Delivered' AND year(order_date) = 2021
UNION ALL
SELECT 'v_popular_products', 'prod_id,description,total_sales_inmillion', count(DISTINCT prod_id)
FROM top_country_orders WHERE delivery_status = 'Delivered'

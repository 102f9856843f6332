-- Reads extract files: yes
SELECT object_name, item, figure::DECIMAL(38, 2) AS figure
FROM (
    SELECT 'product', 'rows', count(*) FROM loaded_product
    UNION ALL SELECT 'company', 'rows', count(*) FROM loaded_company
    UNION ALL SELECT 'customer', 'rows', count(*) FROM loaded_customer
    UNION ALL SELECT 'price', 'rows', count(*) FROM loaded_price
    UNION ALL SELECT 'orders', 'rows', count(*) FROM loaded_orders
    UNION ALL SELECT 'weblog', 'rows', count(*) FROM hits
    UNION ALL SELECT 'calendar', 'rows', 3650
    UNION ALL (SELECT 'report_top_devices', used_device, count(*) FROM hits GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5)
    UNION ALL
    SELECT 'report_monthly_sales', strftime(order_date, '%Y%m'), round(sum(amount) * 0.000001, 2)
    FROM loaded_orders WHERE delivery_status = 'Delivered' AND year(order_date) = 2021 GROUP BY ALL
    UNION ALL
    SELECT 'report_popular_products', prod_id::VARCHAR, round(sum(amount) * 0.000001, 2)
    FROM top_country_orders WHERE delivery_status = 'Delivered' GROUP BY ALL
) figures(object_name, item, figure)

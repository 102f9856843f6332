SELECT prod_id, description, round(sum(amount) * 0.000001, 2)::DECIMAL(38, 2) AS total_sales_inmillion
FROM top_country_orders JOIN current_product USING (prod_id)
WHERE delivery_status = 'Delivered' GROUP BY ALL

SELECT prod_id, description, sum(amount) AS sales
FROM loaded_orders JOIN current_product USING (prod_id) WHERE delivery_status = 'Delivered' GROUP BY ALL

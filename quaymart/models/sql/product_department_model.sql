-- Open columns: predicted_department
SELECT prod_id, department FROM current_product WHERE department IS NULL OR prod_id % 5 = 0

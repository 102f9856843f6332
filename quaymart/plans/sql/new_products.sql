SELECT prod_id, description, department, class FROM current_product
WHERE first_seen = (SELECT max(extract_date) FROM src_product)

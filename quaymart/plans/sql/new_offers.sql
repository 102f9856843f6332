SELECT cu_id, prod_id, unit_price, supplier_flag FROM price_actions
WHERE action = 'inserted' AND extract_date = (SELECT max(extract_date) FROM src_price)

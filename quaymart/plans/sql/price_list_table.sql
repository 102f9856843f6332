SELECT cu_id, prod_id, unit_price, supplier_flag FROM current_price

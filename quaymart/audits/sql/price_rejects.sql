SELECT extract_date, cu_id, prod_id, unit_price, supplier_flag, reject_reason
FROM vetted_price WHERE reject_reason IS NOT NULL

SELECT 'product' AS table_name, prod_id AS business_id, first_seen AS first_loaded, extract_date AS last_loaded,
       description AS label
FROM current_product
ANTI JOIN (FROM src_product WHERE extract_date = (SELECT max(extract_date) FROM src_product)) USING (prod_id)
UNION ALL
SELECT 'company' AS table_name, cu_id AS business_id, first_seen AS first_loaded, extract_date AS last_loaded,
       name AS label
FROM current_company
ANTI JOIN (FROM src_company WHERE extract_date = (SELECT max(extract_date) FROM src_company)) USING (cu_id)
UNION ALL
SELECT 'customer' AS table_name, do_id AS business_id, first_seen AS first_loaded, extract_date AS last_loaded,
       full_name AS label
FROM current_customer
ANTI JOIN (FROM src_customer WHERE extract_date = (SELECT max(extract_date) FROM src_customer)) USING (do_id)

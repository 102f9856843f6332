SELECT DISTINCT 'company' AS party_type, login_name FROM src_company
WHERE extract_date = (SELECT max(extract_date) FROM src_company)
UNION ALL
SELECT DISTINCT 'customer', login_name FROM src_customer
WHERE extract_date = (SELECT max(extract_date) FROM src_customer)

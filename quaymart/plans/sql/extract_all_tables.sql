SELECT 'product' AS dataset, count(*) AS record_count FROM src_product
WHERE extract_date = (SELECT max(extract_date) FROM src_product)
UNION ALL
SELECT 'company' AS dataset, count(*) AS record_count FROM src_company
WHERE extract_date = (SELECT max(extract_date) FROM src_company)
UNION ALL
SELECT 'customer' AS dataset, count(*) AS record_count FROM src_customer
WHERE extract_date = (SELECT max(extract_date) FROM src_customer)
UNION ALL
SELECT 'price' AS dataset, count(*) AS record_count FROM src_price
WHERE extract_date = (SELECT max(extract_date) FROM src_price)
UNION ALL
SELECT 'orders' AS dataset, count(*) AS record_count FROM src_orders
WHERE extract_date = (SELECT max(extract_date) FROM src_orders)

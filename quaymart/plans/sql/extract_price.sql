SELECT * EXCLUDE (extract_date) REPLACE (
    nullif(supplier_flag, 'NULL') AS supplier_flag
)
FROM src_price
WHERE extract_date = (SELECT max(extract_date) FROM src_price)

SELECT * EXCLUDE (extract_date) REPLACE (
    nullif(name, 'NULL') AS name,
    nullif(supplier_flag, 'NULL') AS supplier_flag,
    nullif(login_name, 'NULL') AS login_name,
    nullif(country, 'NULL') AS country,
    nullif(location, 'NULL') AS location
)
FROM src_company
WHERE extract_date = (SELECT max(extract_date) FROM src_company)

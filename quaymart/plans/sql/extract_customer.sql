SELECT * EXCLUDE (extract_date) REPLACE (
    nullif(first_name, 'NULL') AS first_name,
    nullif(full_name, 'NULL') AS full_name,
    nullif(last_name, 'NULL') AS last_name,
    nullif(login_name, 'NULL') AS login_name,
    nullif(country, 'NULL') AS country,
    nullif(location, 'NULL') AS location
)
FROM src_customer
WHERE extract_date = (SELECT max(extract_date) FROM src_customer)

SELECT * EXCLUDE (extract_date) REPLACE (
    nullif(description, 'NULL') AS description,
    nullif(department, 'NULL') AS department,
    nullif(class, 'NULL') AS class
)
FROM src_product
WHERE extract_date = (SELECT max(extract_date) FROM src_product)

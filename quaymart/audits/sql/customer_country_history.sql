WITH moves AS (
    FROM sound_customer
    QUALIFY row(country, location) IS DISTINCT FROM
            lag(row(country, location)) OVER (PARTITION BY do_id ORDER BY extract_date)
)
SELECT do_id, row_number() OVER history::INT AS version_no, country, location, extract_date AS from_date,
       lead(extract_date, 1, DATE '9999-12-30') OVER history::VARCHAR AS to_date
FROM moves WINDOW history AS (PARTITION BY do_id ORDER BY extract_date)

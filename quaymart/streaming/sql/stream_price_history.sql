WITH changes AS (
    FROM sound_price
    QUALIFY row(unit_price, supplier_flag) IS DISTINCT FROM
            lag(row(unit_price, supplier_flag)) OVER (PARTITION BY cu_id, prod_id ORDER BY extract_date)
)
SELECT cu_id, prod_id, extract_date AS from_date,
       lead(extract_date, 1, DATE '9999-12-30') OVER history::VARCHAR AS to_date,
       unit_price, supplier_flag, lag(unit_price) OVER history AS previous_price
FROM changes WINDOW history AS (PARTITION BY cu_id, prod_id ORDER BY extract_date)

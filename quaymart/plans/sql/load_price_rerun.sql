WITH last_two AS (
    SELECT DISTINCT extract_date FROM src_price ORDER BY extract_date DESC LIMIT 2
), changes AS (
    SELECT *, if(extract_date IN (FROM last_two), (SELECT max(extract_date) FROM last_two), extract_date) AS from_date
    FROM sound_price
    QUALIFY row(unit_price, supplier_flag) IS DISTINCT FROM
            lag(row(unit_price, supplier_flag)) OVER (PARTITION BY cu_id, prod_id ORDER BY extract_date)
), first_of_day AS (
    FROM changes QUALIFY extract_date = min(extract_date) OVER (PARTITION BY cu_id, prod_id, from_date)
)
SELECT cu_id, prod_id, from_date,
       lead(from_date, 1, DATE '9999-12-30') OVER (PARTITION BY cu_id, prod_id ORDER BY from_date)::VARCHAR AS to_date,
       unit_price, supplier_flag
FROM first_of_day

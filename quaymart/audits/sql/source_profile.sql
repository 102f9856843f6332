WITH cells AS (
    SELECT 'product' AS table_name, * FROM (
        UNPIVOT (SELECT extract_date,
                        [typeof(COLUMNS(* EXCLUDE extract_date)), COLUMNS(* EXCLUDE extract_date)::VARCHAR]
                 FROM src_product)
        ON COLUMNS(* EXCLUDE extract_date)
    )
    UNION ALL
    SELECT 'company' AS table_name, * FROM (
        UNPIVOT (SELECT extract_date,
                        [typeof(COLUMNS(* EXCLUDE extract_date)), COLUMNS(* EXCLUDE extract_date)::VARCHAR]
                 FROM src_company)
        ON COLUMNS(* EXCLUDE extract_date)
    )
    UNION ALL
    SELECT 'customer' AS table_name, * FROM (
        UNPIVOT (SELECT extract_date,
                        [typeof(COLUMNS(* EXCLUDE extract_date)), COLUMNS(* EXCLUDE extract_date)::VARCHAR]
                 FROM src_customer)
        ON COLUMNS(* EXCLUDE extract_date)
    )
    UNION ALL
    SELECT 'price' AS table_name, * FROM (
        UNPIVOT (SELECT extract_date,
                        [typeof(COLUMNS(* EXCLUDE extract_date)), COLUMNS(* EXCLUDE extract_date)::VARCHAR]
                 FROM src_price)
        ON COLUMNS(* EXCLUDE extract_date)
    )
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (
        UNPIVOT (SELECT extract_date,
                        [typeof(COLUMNS(* EXCLUDE extract_date)), COLUMNS(* EXCLUDE extract_date)::VARCHAR]
                 FROM src_orders)
        ON COLUMNS(* EXCLUDE extract_date)
    )
), typed AS (
    SELECT *, value[1] = 'VARCHAR' AS is_text, if(value[1] = 'DOUBLE' AND value[2] = '-0.0', '0.0', value[2]) AS shown
    FROM cells
)
SELECT table_name, extract_date, name AS column_name, count(*) AS row_count, count(*) - count(shown) AS null_count,
       count(DISTINCT shown) AS distinct_count,
       if(is_text, count(*) FILTER (replace(shown, ' ', '') = ''), NULL) AS blank_count,
       if(is_text, max(length(shown)), NULL)::INT AS max_length
FROM typed GROUP BY table_name, extract_date, name, is_text

-- The source tables after a trip through extract files, in which the text NULL stands for null.
WITH
src_product AS (
    SELECT prod_id, nullif(COLUMNS('description|department|class'), 'NULL'), extract_date FROM src_product
),
src_company AS (
    SELECT cu_id, nullif(COLUMNS(* EXCLUDE (cu_id, extract_date)), 'NULL'), extract_date FROM src_company
),
src_customer AS (
    SELECT do_id, dob, nullif(COLUMNS(* EXCLUDE (do_id, dob, extract_date)), 'NULL'), extract_date FROM src_customer
),
src_price AS (
    SELECT * REPLACE (nullif(supplier_flag, 'NULL') AS supplier_flag) FROM src_price
),
src_orders AS (
    SELECT * EXCLUDE (order_type, shipping_address, delivery_contact, delivery_status),
           nullif(COLUMNS('order_type|shipping_address|delivery_contact|delivery_status'), 'NULL')
    FROM src_orders
),
batch_days AS (
    SELECT extract_date AS day, row_number() OVER (ORDER BY extract_date) AS day_no,
           extract_date = max(extract_date) OVER () AS is_last
    FROM (SELECT unnest(coalesce(list(DISTINCT extract_date), [DATE '2022-07-04'])) AS extract_date
          FROM (FROM src_product UNION ALL BY NAME FROM src_company UNION ALL BY NAME FROM src_customer
                UNION ALL BY NAME FROM src_price UNION ALL BY NAME FROM src_orders))
)

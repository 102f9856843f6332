-- Definitions that every statement may use: sound, current and accepted rows, and parsed text files.
WITH
sound_product AS (
    FROM (SELECT DISTINCT * FROM src_product WHERE prod_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY prod_id, extract_date) = 1
),
current_product AS (
    SELECT *, min(extract_date) OVER (PARTITION BY prod_id) AS first_seen FROM sound_product
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY prod_id)
),
sound_company AS (
    FROM (SELECT DISTINCT * FROM src_company WHERE cu_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY cu_id, extract_date) = 1
),
current_company AS (
    SELECT *, min(extract_date) OVER (PARTITION BY cu_id) AS first_seen FROM sound_company
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY cu_id)
),
sound_customer AS (
    FROM (SELECT DISTINCT * FROM src_customer WHERE do_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY do_id, extract_date) = 1
),
current_customer AS (
    SELECT *, min(extract_date) OVER (PARTITION BY do_id) AS first_seen FROM sound_customer
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY do_id)
),
sound_price AS (
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM src_price WHERE cu_id IS NOT NULL AND prod_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY cu_id, prod_id, extract_date) = 1
),
current_price AS (
    FROM sound_price QUALIFY extract_date = max(extract_date) OVER (PARTITION BY cu_id, prod_id)
),
-- Through text, a double is rounded from its shortest decimal form, as it is in Spark.
sound_orders AS (
    SELECT *, try_cast((qty * unit_price)::VARCHAR AS DECIMAL(38, 4)) AS amount
    FROM (SELECT DISTINCT * FROM src_orders WHERE order_num IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_num, extract_date) = 1
),
current_orders AS (
    SELECT *, min(extract_date) OVER (PARTITION BY order_num) AS first_seen FROM sound_orders
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY order_num)
),
parties AS (
    SELECT true AS is_company, cu_id AS party_id, name, login_name, country FROM current_company
    UNION ALL
    SELECT false, do_id, full_name, login_name, country FROM current_customer
),
vetted_price AS (
    SELECT s.*,
           CASE WHEN s.cu_id IS NULL OR s.prod_id IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY s.cu_id, s.prod_id, s.extract_date) > 1 THEN 'duplicate_key'
                WHEN c.cu_id IS NULL THEN 'unknown_company'
                WHEN p.prod_id IS NULL THEN 'unknown_product' END AS reject_reason
    FROM (SELECT * EXCLUDE (row_id), count(*) AS copies FROM src_price GROUP BY ALL) s
    LEFT JOIN current_company c ON c.cu_id = s.cu_id AND c.first_seen <= s.extract_date
    LEFT JOIN current_product p ON p.prod_id = s.prod_id AND p.first_seen <= s.extract_date
),
vetted_orders AS (
    SELECT o.*,
           CASE WHEN o.order_num IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY o.order_num, o.extract_date) > 1 THEN 'duplicate_key'
                WHEN firm.cu_id IS NULL AND person.do_id IS NULL THEN 'unknown_buyer'
                WHEN p.prod_id IS NULL THEN 'unknown_product'
                WHEN s.cu_id IS NULL THEN 'unknown_seller' END AS reject_reason
    FROM (SELECT *, count(*) AS copies FROM src_orders GROUP BY ALL) o
    LEFT JOIN current_company firm
           ON firm.cu_id = if(o.order_type = 'COMPANY_PO', o.buyer, NULL) AND firm.first_seen <= o.extract_date
    LEFT JOIN current_customer person
           ON person.do_id = if(o.order_type LIKE 'COMPANY_SALES', o.buyer, NULL)
          AND person.first_seen <= o.extract_date
    LEFT JOIN current_product p ON p.prod_id = o.prod_id AND p.first_seen <= o.extract_date
    LEFT JOIN current_company s ON s.cu_id = o.seller AND s.first_seen <= o.extract_date
),
refused_rows AS (
    SELECT 'product' AS table_name, extract_date, if(prod_id IS NULL, 'null_key', 'duplicate_key') AS reject_reason
    FROM (FROM src_product EXCEPT FROM sound_product)
    UNION ALL
    SELECT 'company', extract_date, if(cu_id IS NULL, 'null_key', 'duplicate_key')
    FROM (FROM src_company EXCEPT FROM sound_company)
    UNION ALL
    SELECT 'customer', extract_date, if(do_id IS NULL, 'null_key', 'duplicate_key')
    FROM (FROM src_customer EXCEPT FROM sound_customer)
    UNION ALL
    SELECT 'price', extract_date, reject_reason FROM vetted_price WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT 'orders', extract_date, reject_reason FROM vetted_orders WHERE reject_reason IS NOT NULL
),
-- What the load does with each accepted row.
product_actions AS (
    SELECT * EXCLUDE (compared),
           CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, row(description, department, class) AS compared FROM sound_product)
    WINDOW history AS (PARTITION BY prod_id ORDER BY extract_date)
),
company_actions AS (
    SELECT * EXCLUDE (compared),
           CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, row(name, supplier_flag, login_name, country, location) AS compared FROM sound_company)
    WINDOW history AS (PARTITION BY cu_id ORDER BY extract_date)
),
customer_actions AS (
    SELECT * EXCLUDE (compared),
           CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, row(first_name, full_name, last_name, dob, login_name, country, location) AS compared
          FROM sound_customer)
    WINDOW history AS (PARTITION BY do_id ORDER BY extract_date)
),
price_actions AS (
    SELECT * EXCLUDE (compared),
           CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, row(unit_price, supplier_flag) AS compared FROM vetted_price WHERE reject_reason IS NULL)
    WINDOW history AS (PARTITION BY cu_id, prod_id ORDER BY extract_date)
),
order_actions AS (
    SELECT * EXCLUDE (compared),
           CASE WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, row(parent_order_num, order_type, buyer, seller, prod_id, ordered_by, qty, unit_price, order_date,
                        shipping_address, delivery_contact, delivery_status, delivered_date) AS compared
          FROM vetted_orders WHERE reject_reason IS NULL)
    WINDOW history AS (PARTITION BY order_num ORDER BY extract_date)
),
loaded_product AS (
    SELECT *, 'Y' AS current_flg,
           min(extract_date) OVER history::TIMESTAMP AS rcd_insert_dt,
           max(extract_date) FILTER (action != 'unchanged') OVER history::TIMESTAMP AS rcd_update_dt
    FROM product_actions
    WINDOW history AS (PARTITION BY prod_id)
    QUALIFY extract_date = max(extract_date) OVER history
),
loaded_company AS (
    SELECT *, 'Y' AS current_flg,
           min(extract_date) OVER history::TIMESTAMP AS rcd_insert_dt,
           max(extract_date) FILTER (action != 'unchanged') OVER history::TIMESTAMP AS rcd_update_dt
    FROM company_actions
    WINDOW history AS (PARTITION BY cu_id)
    QUALIFY extract_date = max(extract_date) OVER history
),
loaded_customer AS (
    SELECT *, 'Y' AS current_flg,
           min(extract_date) OVER history::TIMESTAMP AS rcd_insert_dt,
           max(extract_date) FILTER (action != 'unchanged') OVER history::TIMESTAMP AS rcd_update_dt
    FROM customer_actions
    WINDOW history AS (PARTITION BY do_id)
    QUALIFY extract_date = max(extract_date) OVER history
),
loaded_orders AS (
    SELECT * EXCLUDE (last_update_dt, copies, reject_reason) REPLACE (qty * unit_price AS total_amount),
           try_cast((qty * unit_price)::VARCHAR AS DECIMAL(38, 4)) AS amount,
           min(extract_date) OVER history::TIMESTAMP AS rcd_insert_dt,
           max(extract_date) FILTER (action != 'unchanged') OVER history::TIMESTAMP AS rcd_update_dt
    FROM order_actions
    WINDOW history AS (PARTITION BY order_num)
    QUALIFY extract_date = max(extract_date) OVER history
),
loaded_price AS (
    SELECT extract_date AS from_date,
           coalesce(lead(extract_date) OVER history, DATE '9999-12-30')::VARCHAR AS to_date,
           cu_id, prod_id, unit_price, supplier_flag,
           extract_date::TIMESTAMP AS rcd_insert_dt,
           coalesce(lead(extract_date) OVER history, extract_date)::TIMESTAMP AS rcd_update_dt
    FROM price_actions WHERE action != 'unchanged'
    WINDOW history AS (PARTITION BY cu_id, prod_id ORDER BY extract_date)
),
log_lines AS (
    SELECT *, regexp_full_match(line || ' ', '(("([^"]|"")*"|[^ "]*) ){10}') AS has_ten_fields
    FROM weblog_lines WHERE starts_with(file_name, 'weblog_') AND ends_with(file_name, '.log')
),
log_fields AS (
    SELECT file_name, line_no, line, f[1] AS ip, f[2] AS identity, f[3] AS username, f[4] AS time, f[5] AS time_zone,
           f[6] AS request, f[7] AS status, f[8] AS size, f[9] AS referer, f[10] AS agent
    FROM (
        SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line || ' ', '("(?:[^"]|"")*"|[^ "]*) ', 1)] AS f
        FROM log_lines WHERE has_ten_fields
    )
),
log_times AS (
    SELECT *, rtrim(time_zone, ']') AS tz_offset,
           if(regexp_full_match(time, '\[*\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
              try_strptime(ltrim(time, '['), '%d/%b/%Y:%H:%M:%S'), NULL) AS local_time,
           if(regexp_full_match(tz_offset, '[-+]\d\d[0-5]\d'),
              try_cast(tz_offset[1:3] AS INT) * 60 + try_cast(tz_offset[1] || tz_offset[4:5] AS INT), NULL) AS ahead
    FROM log_fields
),
hits AS (
    SELECT file_name, line_no, line, ip, identity, username, local_time - to_minutes(ahead) AS time, tz_offset,
           request, status, size, referer, agent,
           coalesce(string_split_regex(substr(agent, nullif(strpos(agent, '('), 0) + 1), '[()]')[1],
                    if(agent IS NULL, 'Unknown', '')) AS used_device
    FROM log_times WHERE year(local_time) > 0 AND abs(ahead) <= 18 * 60
),
country_hits AS (
    SELECT country, count(*) AS hit_count, count(DISTINCT (is_company, party_id)) AS party_count
    FROM hits JOIN parties ON login_name = username GROUP BY country
),
top_country AS (
    SELECT country FROM country_hits ORDER BY hit_count DESC, country NULLS LAST LIMIT 1
),
top_country_orders AS (
    SELECT o.*, t.country
    FROM loaded_orders o
    JOIN parties b ON b.party_id = o.buyer AND b.is_company = (o.order_type = 'COMPANY_PO')
    JOIN current_company s ON s.cu_id = o.seller
    JOIN top_country t ON t.country = coalesce(b.country, s.country)
),
described_orders AS (
    SELECT o.*, p.description, p.department, b.name AS buyer_name, b.country AS buyer_country,
           s.name AS seller_name, s.country AS seller_country, coalesce(b.country, s.country) AS country
    FROM current_orders o
    LEFT JOIN current_product p ON p.prod_id = o.prod_id
    LEFT JOIN current_company s ON s.cu_id = o.seller
    LEFT JOIN parties b ON b.party_id = o.buyer AND b.is_company =
              CASE WHEN o.order_type LIKE 'COMPANY_PO' THEN true WHEN o.order_type LIKE 'COMPANY_SALES' THEN false END
),
order_file_fields AS (
    SELECT *, regexp_full_match(line || '|', $$(('([^']|'')*'|[^|']*)\|)+$$) AS well_quoted,
           [nullif(if(starts_with(x, ''''), replace(x[2:-2], '''''', ''''), nullif(x, '')), 'NULL')
            FOR x IN regexp_extract_all(line || '|', $$('(?:[^']|'')*'|[^|']*)\|$$, 1)] AS f
    FROM order_file_lines
),
order_file_verdicts AS (
    SELECT *, CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(f) != 16 THEN 'field_count'
                   WHEN unreadable IS NOT NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, (
            SELECT arg_min(name, place)
            FROM (VALUES (1, 'order_num', 'whole'), (2, 'parent_order_num', 'whole'), (4, 'buyer', 'whole'),
                         (5, 'seller', 'whole'), (6, 'prod_id', 'whole'), (7, 'ordered_by', 'whole'),
                         (8, 'qty', 'real'), (9, 'unit_price', 'real'), (10, 'total_amount', 'real'),
                         (11, 'order_date', 'day'), (15, 'delivered_date', 'day'), (16, 'last_update_dt', 'day')
                 ) typed(place, name, kind)
            WHERE f[place] IS NOT NULL AND NOT CASE kind
                WHEN 'whole' THEN regexp_full_match(f[place], '-?\d+') AND try_cast(f[place] AS BIGINT) IS NOT NULL
                WHEN 'real' THEN regexp_full_match(f[place], '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                ELSE regexp_full_match(f[place], '\d{4}-\d\d-\d\d')
                     AND coalesce(year(try_cast(f[place] AS DATE)), 0) > 0
                END
        ) AS unreadable
        FROM order_file_fields
    )
)

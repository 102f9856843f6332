SELECT try_cast(f[1] AS BIGINT) AS order_num,
       try_cast(f[2] AS BIGINT) AS parent_order_num,
       f[3] AS order_type,
       try_cast(f[4] AS BIGINT) AS buyer,
       try_cast(f[5] AS BIGINT) AS seller,
       try_cast(f[6] AS BIGINT) AS prod_id,
       try_cast(f[7] AS BIGINT) AS ordered_by,
       try_cast(f[8] AS DOUBLE) AS qty,
       try_cast(f[9] AS DOUBLE) AS unit_price,
       try_cast(f[10] AS DOUBLE) AS total_amount,
       try_cast(f[11] AS DATE) AS order_date,
       f[12] AS shipping_address,
       f[13] AS delivery_contact,
       f[14] AS delivery_status,
       try_cast(f[15] AS DATE) AS delivered_date,
       try_cast(f[16] AS DATE) AS last_update_dt
FROM order_file_verdicts
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0

SELECT *, count(*) AS copies, 'null_key' AS reject_reason FROM src_customer WHERE do_id IS NULL GROUP BY ALL

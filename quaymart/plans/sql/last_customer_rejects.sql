SELECT *, if(do_id IS NULL, 'null_key', 'duplicate_key') AS reject_reason
FROM (SELECT *, count(*) AS copies FROM src_customer GROUP BY ALL)
WHERE extract_date = (SELECT max(extract_date) FROM src_customer)
QUALIFY do_id IS NULL OR count(*) OVER (PARTITION BY do_id) > 1

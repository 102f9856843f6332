SELECT *, count(*) AS copies FROM src_customer GROUP BY ALL

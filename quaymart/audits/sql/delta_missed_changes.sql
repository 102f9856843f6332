WITH compared AS (
    SELECT order_num, extract_date, last_update_dt, row(*COLUMNS(* EXCLUDE (extract_date, last_update_dt))) AS content
    FROM sound_orders
)
SELECT n.order_num, if(o.order_num IS NULL, 'new', 'changed') AS change_type, n.last_update_dt,
       o.extract_date AS previous_date
FROM compared n ASOF LEFT JOIN compared o ON n.order_num = o.order_num AND n.extract_date > o.extract_date
WHERE n.extract_date = (SELECT max(extract_date) FROM src_orders)
  AND (n.last_update_dt IS NULL OR n.last_update_dt <= n.extract_date - 2)
  AND (o.order_num IS NULL OR n.content IS DISTINCT FROM o.content)

WITH recovered AS (
    SELECT order_num, rcd_insert_dt::DATE AS accepted_on FROM loaded_orders
)
SELECT order_num, min(extract_date) AS first_refused, accepted_on,
       count(*) FILTER (accepted_on IS NULL OR extract_date < accepted_on) AS refusals,
       (accepted_on - first_refused)::INT AS wait_days
FROM sound_orders LEFT JOIN recovered USING (order_num)
GROUP BY order_num, accepted_on HAVING first_refused IS DISTINCT FROM accepted_on

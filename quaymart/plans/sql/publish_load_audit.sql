-- Reads extract files: yes
SELECT table_name, reject_reason, count(reject_reason) AS rejected_count,
       (SELECT max(day_no) FROM batch_days) AS batch_id, 'COMPLETE' AS status
FROM unnest(['product', 'company', 'customer', 'price', 'orders']) loads(table_name)
LEFT JOIN (FROM refused_rows WHERE extract_date = (SELECT max(day) FROM batch_days)) USING (table_name)
GROUP BY table_name, reject_reason

SELECT used_device, count(*) AS login_count FROM hits
GROUP BY used_device ORDER BY login_count DESC, used_device LIMIT 5

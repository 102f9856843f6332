SELECT used_device, count(*) AS login_count FROM hits GROUP BY used_device

SELECT date_trunc('hour', time) AS hour_start, used_device, count(*) AS hit_count FROM hits GROUP BY ALL

SELECT agent, count(*) AS hit_count, used_device FROM hits GROUP BY ALL

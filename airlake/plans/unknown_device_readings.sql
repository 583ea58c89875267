SELECT c.device_id, count(*) AS n_rows, min(c.time_) AS first_time, max(c.time_) AS last_time
FROM clean c WHERE c.device_id NOT IN (SELECT lower(device_id) FROM device)
GROUP BY 1

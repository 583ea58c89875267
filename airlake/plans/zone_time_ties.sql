SELECT zone, time_utc, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
FROM reading_context GROUP BY 1, 2 HAVING count(*) >= 2

SELECT d.device_id, d.serial_number, d.verbose_name, max(c.time_) AS last_time, count(c.time_) AS n_rows
FROM device d LEFT JOIN clean c ON c.device_id = d.device_id
GROUP BY 1, 2, 3

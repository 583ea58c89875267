SELECT device_id, serial_number, CAST(timezone('Europe/London', timezone('UTC', time_utc)) AS DATE) AS day,
       count(*) AS n_rows
FROM reading_context WHERE serial_number IS NOT NULL AND start_time IS NULL GROUP BY 1, 2, 3

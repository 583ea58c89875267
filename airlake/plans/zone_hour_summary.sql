SELECT zone, date_trunc('hour', time_utc) AS hour_utc,
       timezone('Europe/London', timezone('UTC', date_trunc('hour', time_utc))) AS hour_europe_london,
       count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
       avg(co2) AS co2_mean, avg(humidity) AS humidity_mean, avg(temperature) AS temperature_mean
FROM reading_context GROUP BY 1, 2

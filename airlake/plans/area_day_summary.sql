SELECT area, CAST(timezone('Europe/London', timezone('UTC', time_utc)) AS DATE) AS day, count(*) AS n_rows,
       min(co2) AS co2_min, avg(co2) AS co2_mean, max(co2) AS co2_max,
       min(humidity) AS humidity_min, avg(humidity) AS humidity_mean, max(humidity) AS humidity_max,
       min(temperature) AS temperature_min, avg(temperature) AS temperature_mean, max(temperature) AS temperature_max
FROM reading_context GROUP BY 1, 2

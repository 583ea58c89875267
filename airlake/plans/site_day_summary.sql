SELECT site, CAST(timezone('Europe/London', timezone('UTC', time_utc)) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT device_id) AS n_devices, avg(co2) AS co2_mean, max(co2) AS co2_max,
       max(co2_excess) AS co2_excess_max
FROM reading_context WHERE site IS NOT NULL GROUP BY 1, 2

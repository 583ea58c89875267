WITH hourly AS (
  SELECT serial_number, start_time, date_trunc('hour', time_utc) AS hour, avg(co2) AS mean
  FROM reading_context WHERE start_time IS NOT NULL AND co2 > 0 AND isfinite(co2) GROUP BY 1, 2, 3
), daily AS (
  SELECT serial_number, start_time, CAST(timezone('Europe/London', timezone('UTC', hour)) AS DATE) AS day, min(mean) AS lowest
  FROM hourly GROUP BY 1, 2, 3
)
SELECT d.serial_number, d.start_time, any_value(d.site) AS site, any_value(d.co2_baseline) AS sheet_baseline,
       median(lowest) AS estimated_baseline, count(lowest) AS n_days
FROM deployment d LEFT JOIN daily USING (serial_number, start_time) GROUP BY 1, 2

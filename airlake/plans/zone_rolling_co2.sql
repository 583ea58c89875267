SELECT zone, device_id, time_utc, start_time, co2,
       avg(co2) OVER (rz ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS co2_mean_rolling_5_rows,
       min(co2) OVER (rz ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS co2_min_rolling_30_rows,
       max(co2) OVER (rz ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS co2_max_rolling_30_rows
FROM reading_context
WINDOW rz AS (PARTITION BY zone ORDER BY time_utc, device_id, start_time NULLS FIRST)

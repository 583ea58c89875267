WITH r AS (
  SELECT *, CAST(timezone('Europe/London', timezone('UTC', time_utc)) AS DATE) AS day FROM reading_context
)
SELECT device_id, serial_number, verbose_name, time_utc, time_europe_london, city, site, area, room, floor,
       zone, height, description, comments, person, air_quality, co2, co2_excess, humidity, temperature,
       min(co2) OVER a AS co2_area_min, min(humidity) OVER a AS humidity_area_min,
       min(temperature) OVER a AS temperature_area_min,
       avg(co2) OVER a AS co2_area_mean, avg(humidity) OVER a AS humidity_area_mean,
       avg(temperature) OVER a AS temperature_area_mean,
       max(co2) OVER a AS co2_area_max, max(humidity) OVER a AS humidity_area_max,
       max(temperature) OVER a AS temperature_area_max,
       min(co2) OVER z AS co2_zone_min, min(humidity) OVER z AS humidity_zone_min,
       min(temperature) OVER z AS temperature_zone_min,
       avg(co2) OVER z AS co2_zone_mean, avg(humidity) OVER z AS humidity_zone_mean,
       avg(temperature) OVER z AS temperature_zone_mean,
       max(co2) OVER z AS co2_zone_max, max(humidity) OVER z AS humidity_zone_max,
       max(temperature) OVER z AS temperature_zone_max,
       avg(co2) OVER (rz ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS co2_mean_rolling_5_rows,
       min(co2) OVER (rz ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS co2_min_rolling_30_rows,
       max(co2) OVER (rz ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS co2_max_rolling_30_rows
FROM r
WINDOW a AS (PARTITION BY area, day),
       z AS (PARTITION BY zone, day),
       rz AS (PARTITION BY zone ORDER BY time_utc, device_id, start_time NULLS FIRST)
ORDER BY time_utc, device_id, start_time NULLS FIRST

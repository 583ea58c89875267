SELECT c.device_id, d.serial_number, d.verbose_name, c.time_ AS time_utc,
       timezone('Europe/London', timezone('UTC', c.time_)) AS time_europe_london,
       p.city, p.site, p.area, p.room, p.floor, p.zone, p.height, p.description, p.comments, p.person,
       c.air_quality, c.co2, c.co2 - coalesce(CAST(p.co2_baseline AS DOUBLE), 0) AS co2_excess,
       c.humidity, c.temperature, p.start_time
FROM clean c
LEFT JOIN device d ON c.device_id = d.device_id
LEFT JOIN deployment p ON d.serial_number = p.serial_number
  AND c.time_ BETWEEN p.start_time AND coalesce(p.end_time, TIMESTAMP '2021-11-16 00:00:00')

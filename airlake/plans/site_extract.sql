SELECT serial_number, verbose_name, time_europe_london, area, room, air_quality, co2, humidity, temperature
FROM reading_view
WHERE time_europe_london BETWEEN TIMESTAMP '2021-10-30 00:00:00' AND TIMESTAMP '2021-11-01 00:00:00'
  AND site LIKE '%Hall%'

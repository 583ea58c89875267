SELECT device_id, date_trunc('minute', instant) AS time_,
       max(air_quality) AS air_quality, max(co2) AS co2, max(humidity) AS humidity,
       max(temperature) AS temperature
FROM message_instants
GROUP BY device_id, date_trunc('minute', instant)

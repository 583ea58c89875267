SELECT device_id, instant AS time_utc, count(*) AS n_rows, count(DISTINCT time_) AS n_texts,
       count(DISTINCT (air_quality, co2, humidity, temperature, lorawan_datarate, lorawan_rssi,
                       lorawan_snr, battery, pm1, pm25, pm10)) = 1 AS identical
FROM message_instants
GROUP BY device_id, instant
HAVING count(*) >= 2

SELECT lower(device_id) AS device_id, time_,
       CASE WHEN regexp_matches(time_, '(Z|[+-][0-9]{2}:[0-9]{2})$')
            THEN timezone('UTC', CAST(time_ AS TIMESTAMPTZ))
            ELSE timezone('UTC', timezone('Europe/London', CAST(time_ AS TIMESTAMP)))
       END AS instant,
       air_quality, co2, humidity, temperature, lorawan_datarate, lorawan_rssi, lorawan_snr,
       battery, pm1, pm25, pm10
FROM sensor_messages

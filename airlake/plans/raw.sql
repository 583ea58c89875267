SELECT DISTINCT lower(device_id) AS device_id, time_, air_quality, co2, humidity, temperature,
       lorawan_datarate, lorawan_rssi, lorawan_snr, battery, pm1, pm25, pm10
FROM sensor_messages

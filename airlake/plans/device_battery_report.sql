WITH per_device AS (
  SELECT device_id, max(instant) AS last_message_utc,
         max(struct_pack(i := instant, b := battery)) FILTER (WHERE battery IS NOT NULL) AS latest,
         count(*) FILTER (WHERE upper(trim(battery)) = 'LOW') AS n_low_messages,
         max(CAST(timezone('Europe/London', timezone('UTC', instant)) AS DATE))
           FILTER (WHERE upper(trim(battery)) = 'LOW') AS last_low_day
  FROM (SELECT DISTINCT device_id, time_, instant, battery FROM message_instants) GROUP BY device_id
), known AS (
  SELECT lower(device_id) AS device_id, serial_number, verbose_name FROM device
)
SELECT coalesce(k.device_id, p.device_id) AS device_id, k.serial_number, k.verbose_name,
       p.last_message_utc, p.latest.b AS battery_latest, p.latest.i AS battery_latest_utc,
       TRY_CAST(trim(p.latest.b) AS DOUBLE) AS battery_volts,
       coalesce(p.n_low_messages, 0) AS n_low_messages, p.last_low_day,
       CAST(floor((epoch(TIMESTAMP '2021-11-16 00:00:00') - epoch(p.last_message_utc)) / 86400) AS BIGINT)
         AS days_since_last_message
FROM known k FULL JOIN per_device p ON k.device_id = p.device_id

WITH matched AS (
  SELECT m.device_id, m.instant, p.site,
         row_number() OVER (PARTITION BY m.device_id, m.instant ORDER BY p.start_time DESC NULLS LAST) AS k
  FROM message_instants m
  LEFT JOIN device d ON m.device_id = d.device_id
  LEFT JOIN deployment p ON d.serial_number = p.serial_number
    AND m.instant BETWEEN p.start_time AND coalesce(p.end_time, TIMESTAMP '2021-11-16 00:00:00')
), placed AS (
  SELECT device_id, instant, site FROM matched WHERE k = 1
), silences AS (
  SELECT device_id, instant AS silent_from, site,
         lead(instant) OVER (PARTITION BY device_id ORDER BY instant) AS silent_until,
         coalesce(silent_until, (SELECT max(instant) FROM placed)) AS ends
  FROM placed
), heard AS (
  SELECT DISTINCT s.device_id, s.silent_from
  FROM silences s JOIN placed o ON o.site = s.site AND o.instant > s.silent_from AND o.instant < s.ends
  WHERE s.ends - s.silent_from > INTERVAL 60 MINUTE
)
SELECT s.device_id, s.silent_from, s.silent_until, s.site,
       CASE WHEN s.site IS NOT NULL THEN h.device_id IS NULL END AS site_silent
FROM silences s LEFT JOIN heard h ON s.device_id = h.device_id AND s.silent_from = h.silent_from
WHERE s.ends - s.silent_from > INTERVAL 60 MINUTE

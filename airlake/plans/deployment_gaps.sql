WITH covered AS (
  SELECT serial_number, start_time, coalesce(end_time, TIMESTAMP '2021-11-16 00:00:00') AS until,
         max(coalesce(end_time, TIMESTAMP '2021-11-16 00:00:00')) OVER (
           PARTITION BY serial_number ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS before
  FROM deployment WHERE serial_number IS NOT NULL AND start_time IS NOT NULL
), gaps AS (
  SELECT serial_number, before AS gap_start, start_time AS gap_end
  FROM covered WHERE before IS NULL OR before < start_time
  UNION ALL
  SELECT serial_number, max(until), CAST(NULL AS TIMESTAMP) FROM covered GROUP BY serial_number
)
SELECT r.device_id, r.serial_number, g.gap_start, g.gap_end, count(*) AS n_rows,
       min(r.time_utc) AS first_reading_utc, max(r.time_utc) AS last_reading_utc
FROM reading_context r
LEFT JOIN gaps g ON g.serial_number = r.serial_number
  AND (g.gap_start IS NULL OR r.time_utc > g.gap_start)
  AND (g.gap_end IS NULL OR r.time_utc < g.gap_end)
WHERE r.serial_number IS NOT NULL AND r.start_time IS NULL
GROUP BY 1, 2, 3, 4

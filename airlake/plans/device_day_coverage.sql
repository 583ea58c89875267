WITH arrived AS (
  SELECT device_id, CAST(timezone('Europe/London', timezone('UTC', instant)) AS DATE) AS day,
         count(*) AS n_messages, count(DISTINCT date_trunc('minute', instant)) AS n_minutes
  FROM message_instants GROUP BY 1, 2),
cleaned AS (
  SELECT device_id, CAST(timezone('Europe/London', timezone('UTC', time_)) AS DATE) AS day, count(*) AS n_clean
  FROM clean GROUP BY 1, 2)
SELECT a.device_id, a.day, a.n_messages, a.n_minutes, coalesce(c.n_clean, 0) AS n_clean
FROM arrived a LEFT JOIN cleaned c ON a.device_id = c.device_id AND a.day = c.day

WITH minutes AS (
  SELECT site, CAST(timezone('Europe/London', timezone('UTC', time_utc)) AS DATE) AS day,
         time_utc AS minute, coalesce(max(co2) > 1000.0, false) AS above
  FROM reading_context WHERE site IS NOT NULL GROUP BY 1, 2, 3
), ended AS (
  SELECT site, day, minute, above,
         lag(minute) OVER w AS previous, lag(above) OVER w AS was_above
  FROM minutes WINDOW w AS (PARTITION BY site, day ORDER BY minute)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE previous IS NULL OR above <> was_above OR minute - previous > INTERVAL 30 MINUTE)
            OVER (PARTITION BY site, day ORDER BY minute) AS run
  FROM ended
), runs AS (
  SELECT site, day, date_diff('minute', min(minute), max(minute)) + 1 AS elapsed, min(minute) AS first, max(minute) AS last
  FROM numbered WHERE above GROUP BY site, day, run
), longest AS (
  SELECT site, day, elapsed, first, last, sum(elapsed) OVER (PARTITION BY site, day) AS total,
         row_number() OVER (PARTITION BY site, day ORDER BY elapsed DESC, first) AS k
  FROM runs
), counts AS (
  SELECT site, day, count(*) AS n_minutes, count(*) FILTER (WHERE above) AS n_minutes_above
  FROM minutes GROUP BY site, day
)
SELECT c.site, c.day, c.n_minutes, c.n_minutes_above, CAST(coalesce(l.total, 0) AS BIGINT) AS elapsed_minutes_above,
       coalesce(l.elapsed, 0) AS longest_run_minutes, l.first AS longest_run_start, l.last AS longest_run_end
FROM counts c LEFT JOIN longest l ON c.site = l.site AND c.day = l.day AND l.k = 1

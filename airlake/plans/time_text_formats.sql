SELECT CASE WHEN time_ LIKE '%+00:00' THEN '+00:00' WHEN time_ LIKE '%+01:00' THEN '+01:00'
            WHEN time_ LIKE '%Z' THEN 'Z'
            WHEN NOT regexp_matches(time_, '([+-][0-9]{2}:?[0-9]{2}|[A-Za-z])$') THEN 'none'
            ELSE 'other' END AS form,
       regexp_matches(time_, '[0-9]{2}:[0-9]{2}:[0-9]{2}[.,][0-9]') AS fraction,
       count(*) AS n_rows, min(time_) AS min_text, max(time_) AS max_text
FROM sensor_messages GROUP BY 1, 2

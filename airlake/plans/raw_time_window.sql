SELECT r.* FROM raw r
WHERE CASE WHEN regexp_matches(time_, '(Z|[+-][0-9]{2}:[0-9]{2})$')
           THEN timezone('UTC', CAST(time_ AS TIMESTAMPTZ))
           ELSE timezone('UTC', timezone('Europe/London', CAST(time_ AS TIMESTAMP)))
      END BETWEEN TIMESTAMP '2021-10-31 00:00:00' AND TIMESTAMP '2021-10-31 02:00:00'

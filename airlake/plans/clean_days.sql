SELECT DISTINCT CAST(timezone('Europe/London', timezone('UTC', time_)) AS DATE) AS day
FROM clean ORDER BY day

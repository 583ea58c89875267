SELECT DISTINCT substr(time_, 1, 10) AS day FROM raw ORDER BY day

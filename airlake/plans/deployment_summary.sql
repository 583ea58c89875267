SELECT serial_number, start_time, any_value(site) AS site, any_value(area) AS area, any_value(zone) AS zone,
       count(*) AS n_rows, min(time_utc) AS first_time, max(time_utc) AS last_time,
       avg(co2) AS co2_mean, avg(co2_excess) AS co2_excess_mean
FROM reading_context WHERE start_time IS NOT NULL GROUP BY 1, 2

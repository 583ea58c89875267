SELECT a.serial_number, a.start_time AS first_start, a.end_time AS first_end,
       b.start_time AS second_start, b.end_time AS second_end,
       coalesce(b.start_time = a.end_time, false) AS touching
FROM deployment a JOIN deployment b
  ON a.serial_number = b.serial_number AND a.start_time < b.start_time
 AND b.start_time <= coalesce(a.end_time, TIMESTAMP '2021-11-16 00:00:00')

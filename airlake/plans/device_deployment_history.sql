SELECT d.device_id, d.serial_number, d.verbose_name, p.start_time, p.end_time, p.city, p.site, p.area, p.zone,
       p.person, p.description, p.floor, p.room, p.height, p.comments,
       row_number() OVER (PARTITION BY d.device_id ORDER BY p.start_time DESC NULLS FIRST) AS deployment_no
FROM device d LEFT JOIN deployment p ON d.serial_number = p.serial_number

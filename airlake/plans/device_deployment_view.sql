SELECT * EXCLUDE (deployment_no), CAST(1 AS BIGINT) AS latest_
FROM device_deployment_history WHERE deployment_no = 1

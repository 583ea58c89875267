WITH listed AS (
  SELECT snapshot_id, fetched_at,
         unnest(CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.data.allDevices') END AS JSON[])) AS obj
  FROM device_snapshots
  WHERE json_valid(body)
)
SELECT lower(obj->>'id') AS device_id, obj->>'serialNumber' AS serial_number,
       obj->>'verboseName' AS verbose_name, CAST(obj AS VARCHAR) AS object
FROM listed
QUALIFY row_number() OVER (PARTITION BY lower(obj->>'id') ORDER BY fetched_at DESC, snapshot_id DESC) = 1

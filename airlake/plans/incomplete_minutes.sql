SELECT *, list_filter(
         [CASE WHEN air_quality IS NULL THEN 'air_quality' END,
          CASE WHEN co2 IS NULL THEN 'co2' END,
          CASE WHEN humidity IS NULL THEN 'humidity' END,
          CASE WHEN temperature IS NULL THEN 'temperature' END], lambda x: x IS NOT NULL) AS missing
FROM minute_rollup
WHERE air_quality IS NULL OR co2 IS NULL OR humidity IS NULL OR temperature IS NULL

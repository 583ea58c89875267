SELECT * FROM minute_rollup
WHERE air_quality IS NOT NULL AND co2 IS NOT NULL AND humidity IS NOT NULL AND temperature IS NOT NULL

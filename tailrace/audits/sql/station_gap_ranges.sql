SELECT station_id, reference_time + 1 AS gap_from,
       lead(reference_time) OVER (PARTITION BY station_id ORDER BY reference_time) AS gap_to,
       (gap_to - gap_from)::INT AS missing_days
FROM precipitation
WHERE precipitation_mm IS NOT NULL
QUALIFY missing_days > 0

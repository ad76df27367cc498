SELECT DISTINCT ON (station_id, reference_time)
       station_id, reference_time, precipitation_mm, quality_code, ingested_at,
       count(*) OVER (PARTITION BY station_id, reference_time) AS readings_seen
FROM precipitation
WHERE precipitation_mm IS NOT NULL
ORDER BY quality_code IS DISTINCT FROM 0, ingested_at DESC NULLS LAST, precipitation_mm DESC,
         quality_code NULLS LAST

SELECT station_id, el_area, station_name, reference_time AS observation_date, precipitation_mm,
       quality_code, quality_code = 0 AS is_verified, ingested_at
FROM precipitation
WHERE precipitation_mm IS NOT NULL

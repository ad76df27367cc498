-- uses: written_readings
WITH batch AS (SELECT * EXCLUDE (load_name) FROM written_readings WHERE load_name = 'reload')
SELECT * FROM precipitation
WHERE reference_time NOT BETWEEN '2024-12-23' AND '2025-01-05' OR NOT EXISTS (FROM batch)
UNION ALL
SELECT * FROM batch

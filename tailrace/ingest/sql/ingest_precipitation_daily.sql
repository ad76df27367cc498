-- uses: written_readings
WITH batch AS (SELECT * EXCLUDE (load_name) FROM written_readings WHERE load_name = 'daily')
SELECT * FROM precipitation WHERE reference_time <> '2025-12-31' OR NOT EXISTS (FROM batch)
UNION ALL
SELECT * FROM batch

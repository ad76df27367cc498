-- uses: load_readings
SELECT * EXCLUDE (load_name, requested_area, ingested_at)
FROM load_readings
WHERE load_name = 'reload'

-- uses: load_responses, load_readings, select_stations
WITH failures AS (
    SELECT * FROM load_responses SEMI JOIN select_stations USING (station_id)
    WHERE load_name = 'reload' AND outcome = 'failed'
), batch AS (
    SELECT * EXCLUDE (load_name, requested_area)
    FROM load_readings SEMI JOIN select_stations USING (station_id)
    WHERE load_name = 'reload' AND requested_area IN ('NO1', 'NO3') AND NOT EXISTS (FROM failures)
)
SELECT * FROM precipitation
WHERE reference_time NOT BETWEEN '2024-12-23' AND '2025-01-05'
   OR station_id NOT IN (SELECT station_id FROM select_stations)
   OR NOT EXISTS (FROM batch)
UNION ALL
SELECT * FROM batch

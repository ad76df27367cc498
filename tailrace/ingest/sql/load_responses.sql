-- uses: decoded_responses
-- The newest response to each request of a registered station, with the load that asks for it.
SELECT j.*, r.el_area AS requested_area,
       CASE WHEN chunk_from || '/' || chunk_to IN ('2024-12-23/2025-01-01', '2025-01-01/2025-01-06')
                THEN 'reload'
            WHEN chunk_from || '/' || chunk_to IN ('2023-12-25/2024-01-01', '2024-01-01/2024-01-08')
                THEN 'stopped'
            WHEN chunk_from || '/' || chunk_to = '2025-12-31/2026-01-01' THEN 'daily'
            WHEN year(chunk_from) BETWEEN 2015 AND 2025 AND dayofyear(chunk_from) = 1
                 AND chunk_to = chunk_from + INTERVAL 1 YEAR THEN 'history' END AS load_name
FROM decoded_responses j
JOIN station_registry r USING (station_id)
WHERE is_newest

-- uses: load_responses
SELECT station_id, chunk_from, chunk_to, response_id, reason, message,
       (SELECT count(*) FROM precipitation) AS table_rows
FROM load_responses
WHERE load_name = 'stopped' AND outcome = 'failed'

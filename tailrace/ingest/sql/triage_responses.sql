-- uses: decoded_responses
SELECT response_id, station_id, chunk_from, chunk_to, outcome, reason, message
FROM decoded_responses

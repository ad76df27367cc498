-- uses: decoded_responses
WITH requests AS (
    SELECT station_id, unnest([DATE '2023-12-25', DATE '2024-01-01']) AS chunk_from,
           unnest([DATE '2024-01-01', DATE '2024-01-08']) AS chunk_to
    FROM station_registry
)
SELECT station_id, chunk_from, chunk_to, if(count(response_id) = 0, 'missing', 'failed') AS state,
       count(response_id) AS attempts, max(reason) FILTER (is_newest) AS last_reason
FROM requests
LEFT JOIN decoded_responses USING (station_id, chunk_from, chunk_to)
GROUP BY ALL
HAVING count(*) FILTER (is_newest AND outcome <> 'failed') = 0

-- uses: decoded_responses
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       coalesce(el_area, '??') AS el_area, count(*) AS responses,
       count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'no_data') AS no_data_count,
       count(*) FILTER (outcome = 'failed') AS failed_count
FROM decoded_responses
LEFT JOIN station_registry USING (station_id)
GROUP BY ALL

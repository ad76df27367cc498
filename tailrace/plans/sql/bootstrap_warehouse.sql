-- uses: week_records, unnest_area_lists
-- A request is answered by the first of its first three recordings that has not failed.
WITH observation_responses AS (
    SELECT *, recording_id AS response_id, recorded_at AS fetched_at
    FROM service_recordings
    JOIN (SELECT station_id FROM station_registry) ON station_ids = [station_id]
    WHERE year(chunk_from) BETWEEN 2015 AND 2025 AND dayofyear(chunk_from) = 1
        AND chunk_to = chunk_from + INTERVAL 1 YEAR
    QUALIFY row_number() OVER (
        PARTITION BY station_id, chunk_from ORDER BY recorded_at, recording_id
    ) <= 3
), answers AS (
    SELECT response_id, chunk_from FROM ({decoded_responses})
    WHERE outcome <> 'failed'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, chunk_from ORDER BY fetched_at, response_id
    ) = 1
), precipitation AS (
    SELECT *, TIMESTAMPTZ '2026-01-01 12:00:00+00' AS ingested_at
    FROM ({flatten_observations})
    JOIN answers USING (response_id)
    WHERE year(reference_time) = year(chunk_from)
), reservoir_stats AS (
    FROM week_records WHERE resource = 'reservoir_stats'
), areas_elspot AS (
    FROM unnest_area_lists WHERE child_table = 'areas_elspot'
)
FROM ({rpt_biggest_changes})
WHERE (SELECT count(*) FROM answers) = 11 * (SELECT count(*) FROM station_registry)

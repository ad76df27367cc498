WITH observation_responses AS (
    SELECT *, recording_id AS response_id, recorded_at AS fetched_at, '' AS station_id
    FROM service_recordings
    WHERE chunk_to = chunk_from + 1
), taken AS (
    SELECT station_id, chunk_from, response_id
    FROM (SELECT * REPLACE (unnest(station_ids) AS station_id) FROM observation_responses)
    SEMI JOIN station_registry USING (station_id)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, chunk_from ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), failed AS (
    SELECT chunk_from FROM ({triage_responses})
    WHERE outcome = 'failed' AND response_id IN (SELECT response_id FROM taken)
), batch AS (
    SELECT * EXCLUDE (response_id), TIMESTAMPTZ '2026-01-01 12:00:00+00' AS ingested_at
    FROM ({flatten_observations}) f
    WHERE reference_time NOT IN (FROM failed) AND EXISTS (
        FROM taken t WHERE t.response_id = f.response_id AND t.chunk_from = f.reference_time
    ) AND (
        EXISTS (FROM taken t WHERE t.response_id = f.response_id AND t.station_id = f.station_id)
        OR station_id NOT IN (SELECT station_id FROM station_registry)
    )
)
SELECT * FROM precipitation WHERE reference_time NOT IN (SELECT reference_time FROM batch)
UNION ALL
SELECT * FROM batch

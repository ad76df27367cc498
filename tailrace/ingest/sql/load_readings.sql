-- uses: load_responses, flatten_observations
SELECT load_name, requested_area, f.* EXCLUDE (response_id),
       TIMESTAMPTZ '2026-01-01 12:00:00+00' AS ingested_at
FROM flatten_observations f
JOIN load_responses USING (response_id)
WHERE reference_time >= chunk_from AND reference_time < chunk_to

-- uses: flatten_observations
WITH accepted AS (
    SELECT f.*, chunk_from, chunk_to, fetched_at
    FROM flatten_observations f
    JOIN observation_responses USING (response_id, station_id)
    WHERE reference_time >= chunk_from AND reference_time < chunk_to
), usable AS (
    SELECT DISTINCT response_id, station_id, chunk_from, chunk_to, fetched_at FROM accepted
)
SELECT * FROM precipitation p
ANTI JOIN usable u
    ON u.station_id = p.station_id AND p.reference_time BETWEEN u.chunk_from AND u.chunk_to - 1
UNION ALL
SELECT * EXCLUDE (response_id, chunk_from, chunk_to) FROM accepted a
ANTI JOIN usable u
    ON u.station_id = a.station_id AND a.reference_time BETWEEN u.chunk_from AND u.chunk_to - 1
    AND (u.fetched_at, u.response_id) > (a.fetched_at, a.response_id)

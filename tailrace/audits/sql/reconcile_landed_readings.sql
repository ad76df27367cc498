-- uses: stream_ingest_precipitation
WITH stored AS (
    SELECT station_id, reference_time, list_sort(list((precipitation_mm, quality_code))) AS pairs
    FROM precipitation GROUP BY ALL
), landed AS (
    SELECT station_id, reference_time, list_sort(list((precipitation_mm, quality_code))) AS pairs
    FROM stream_ingest_precipitation GROUP BY ALL
)
SELECT station_id, reference_time, coalesce(len(stored.pairs), 0) AS stored_rows,
       coalesce(len(landed.pairs), 0) AS landed_rows,
       CASE 0 WHEN stored_rows THEN 'missing' WHEN landed_rows THEN 'withdrawn' ELSE 'changed' END
           AS verdict
FROM stored
FULL JOIN landed USING (station_id, reference_time)
WHERE stored.pairs IS DISTINCT FROM landed.pairs

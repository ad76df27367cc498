-- uses: decoded_responses
WITH days AS (
    SELECT response_id, unnest(json_extract(doc, '$.data[*]')) AS entry
    FROM decoded_responses
    WHERE outcome = 'ok'
), observed AS (
    SELECT response_id, split_part(entry ->> 'sourceId', ':', 1) AS station_id,
           split_part(entry ->> 'referenceTime', 'T', 1) AS day_text,
           unnest(json_extract(entry, '$.observations[*]')) AS observation
    FROM days
)
SELECT response_id, station_id, coalesce(station_name, 'Unknown') AS station_name,
       coalesce(el_area, '??') AS el_area,
       CASE WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(day_text AS DATE) END
           AS reference_time,
       (observation ->> 'value')::DOUBLE AS precipitation_mm,
       (observation ->> 'qualityCode')::INT AS quality_code
FROM observed
LEFT JOIN station_registry USING (station_id)
WHERE (observation ->> 'elementId') = 'sum(precipitation_amount P1D)'

-- uses: page_records
WITH lists AS (
    SELECT *, json_extract(item -> list_name, '$[*]') AS areas
    FROM (SELECT *, unnest(['land', 'elspot', 'vassdrag']) AS list_name FROM page_records)
    WHERE resource = 'areas' AND is_newest_load
)
SELECT 'areas_' || list_name AS child_table, response_id, record_index, place - 1 AS list_index,
       area ->> 'navn' AS navn, area ->> 'navn_langt' AS navn_langt,
       area ->> 'beskrivelse' AS beskrivelse, area ->> 'omrType' AS omr_type,
       (area ->> 'omrnr')::BIGINT AS omrnr
FROM (SELECT *, unnest(areas) AS area, generate_subscripts(areas, 1)::INT AS place FROM lists)

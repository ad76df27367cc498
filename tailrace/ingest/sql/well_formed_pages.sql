-- uses: listed_pages
WITH typed AS (
    SELECT response_id, resource, regexp_replace(fullkey, '[0-9"]', '', 'g') AS place, type
    FROM listed_pages, json_tree(doc)
), mistyped AS (
    SELECT response_id FROM typed
    WHERE NOT list_contains(
        CASE WHEN place SIMILAR TO '.*\.(dato_Id|omrType|navn|navn_langt|beskrivelse)'
                 THEN ['VARCHAR', 'NULL']
             WHEN place SIMILAR TO '.*\.(omrnr|iso_aar|iso_uke)' THEN ['BIGINT', 'UBIGINT', 'NULL']
             WHEN place SIMILAR TO '.*([fF]yllings[gG]rad|_forrige_uke|_TWh)'
                 THEN ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']
             WHEN place LIKE '%.erForelopig' THEN ['BOOLEAN', 'NULL']
             WHEN place SIMILAR TO '.*\.(land|elspot|vassdrag)' THEN ['ARRAY', 'NULL']
             WHEN place SIMILAR TO '.*\.(land|elspot|vassdrag)\[\]' THEN ['OBJECT'] END,
        type
    )
)
SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY resource) AS is_newest_load
FROM listed_pages
ANTI JOIN mistyped USING (response_id)

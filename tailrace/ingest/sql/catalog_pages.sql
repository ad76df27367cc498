WITH parsed AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM catalog_responses
)
SELECT page_number, doc,
       json_type(doc) = 'OBJECT'
       AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
       AND coalesce(json_type(doc, '$.error'), 'NULL') IN ('OBJECT', 'NULL')
       AND json_type(doc, '$.data[*].id') = repeat(['VARCHAR'], len(json_type(doc, '$.data[*]')))
       AND ['VARCHAR', 'NULL'] @> flatten([
           json_type(doc, ['$.error.reason', '$.error.message']),
           json_type(doc, '$.data[*].name'), json_type(doc, '$.data[*].county'),
           json_type(doc, '$.data[*].municipality'),
           json_type(doc, '$.data[*].validFrom'), json_type(doc, '$.data[*].validTo')
       ]) AS is_well_formed,
       is_well_formed AND http_status BETWEEN 200 AND 299
           AND json_type(doc, '$.error') IS DISTINCT FROM 'OBJECT' AS is_good,
       row_number() OVER (PARTITION BY page_number ORDER BY fetched_at DESC, response_id DESC) = 1
           AS is_newest
FROM parsed

-- A path with a wildcard gives the types of the values that are present. A required field must
-- therefore give as many as its parent list has elements.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM observation_responses
), shaped AS (
    SELECT *,
           json_type(doc, '$.data[*]') AS days,
           json_type(doc, '$.data[*].observations[*]') AS observations,
           json_type(doc, '$.data[*].sourceId') || json_type(doc, '$.data[*].referenceTime')
               || json_type(doc, '$.data[*].observations[*].elementId') AS required_texts,
           json_type(doc, '$.data[*].observations') AS required_lists,
           coalesce(json_type(doc, '$.error'), 'NULL') AS error_type
    FROM parsed
), checked AS (
    SELECT *,
           json_type(doc) = 'OBJECT'
           AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
           AND error_type IN ('OBJECT', 'NULL')
           AND ['VARCHAR', 'NULL'] @> json_type(doc, ['$.error.reason', '$.error.message'])
           AND ['OBJECT'] @> (days || observations)
           AND required_lists = repeat(['ARRAY'], len(days))
           AND required_texts = repeat(['VARCHAR'], 2 * len(days) + len(observations))
           AND ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']
               @> json_type(doc, '$.data[*].observations[*].value')
           AND ['BIGINT', 'UBIGINT', 'NULL']
               @> json_type(doc, '$.data[*].observations[*].qualityCode') AS is_well_formed,
           is_well_formed AND error_type = 'OBJECT' AS has_error
    FROM shaped
)
SELECT response_id, station_id, chunk_from, chunk_to, fetched_at, doc,
       CASE WHEN NOT is_well_formed THEN 'undecodable'
            WHEN has_error THEN coalesce(doc ->> '$.error.reason', '')
            WHEN http_status NOT BETWEEN 200 AND 299 THEN http_status::VARCHAR END AS reason,
       CASE WHEN has_error THEN coalesce(doc ->> '$.error.message', '') END AS message,
       CASE WHEN has_error AND (reason = 'Not found' OR http_status IN (404, 412)) THEN 'no_data'
            WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS outcome,
       row_number() OVER (
           PARTITION BY station_id, chunk_from, chunk_to ORDER BY fetched_at DESC, response_id DESC
       ) = 1 AS is_newest
FROM checked

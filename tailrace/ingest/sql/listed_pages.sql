-- The reservoir pages that are JSON lists of objects.
SELECT response_id, resource, loaded_at, doc
FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM reservoir_responses)
WHERE json_type(doc) = 'ARRAY' AND ['OBJECT'] @> json_type(doc, '$[*]')

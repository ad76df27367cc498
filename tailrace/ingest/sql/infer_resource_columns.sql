-- uses: listed_pages
WITH filled AS (
    SELECT resource, field.key AS source_field, list(DISTINCT field.type) AS types,
           count(*) AS filled_records
    FROM (SELECT resource, unnest(json_extract(doc, '$[*]')) AS item FROM listed_pages),
         json_each(item) field
    WHERE field.type <> 'NULL'
    GROUP BY ALL
)
SELECT resource, source_field,
       lower(regexp_replace(
           regexp_replace(source_field, '(\p{Lu})(\p{Lu}\p{Ll})', '\1_\2', 'g'),
           '([\p{Ll}\d])(\p{Lu})', '\1_\2', 'g'
       )) AS column_name,
       CASE WHEN types <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN types <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            WHEN types = ['BOOLEAN'] THEN 'boolean'
            WHEN types = ['ARRAY'] THEN 'array'
            WHEN types = ['OBJECT'] THEN 'struct' ELSE 'string' END AS data_type,
       filled_records, count(*) OVER (PARTITION BY resource, column_name) > 1 AS collides
FROM filled

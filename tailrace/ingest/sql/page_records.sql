-- uses: well_formed_pages
SELECT response_id, resource, loaded_at, is_newest_load, unnest(items) AS item,
       generate_subscripts(items, 1)::INT - 1 AS record_index
FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM well_formed_pages)

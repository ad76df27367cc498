SELECT station_id, greatest(make_date(y, 1, 1), DATE '2015-06-15') AS chunk_from,
       make_date(y + 1, 1, 1) AS chunk_to
FROM (SELECT station_id, unnest(range(2015, 2026)) AS y FROM station_registry)

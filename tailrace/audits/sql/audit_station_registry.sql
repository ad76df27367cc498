-- uses: catalog_entries
SELECT station_id, r.el_area, c.id IS NOT NULL AS in_catalog, is_active, c.el_area AS catalog_area,
       (c.el_area <> r.el_area) IS TRUE AS area_differs,
       (
           SELECT max(reference_time) FROM precipitation p
           WHERE p.station_id = r.station_id AND precipitation_mm IS NOT NULL
       ) AS last_reading_date
FROM station_registry r
LEFT JOIN (SELECT DISTINCT ON (id) * FROM catalog_entries ORDER BY page_number, place) c
    ON c.id = r.station_id

-- uses: catalog_entries
SELECT el_area,
       row_number() OVER (PARTITION BY el_area ORDER BY name, page_number, place) AS position,
       id, name, county, municipality, is_active
FROM catalog_entries
WHERE el_area IN ('NO3', 'NO4')

-- uses: catalog_elements
SELECT county, el_area, count(*) AS entry_count FROM catalog_elements GROUP BY ALL

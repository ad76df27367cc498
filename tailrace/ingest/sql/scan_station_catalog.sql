-- uses: catalog_entries
SELECT * EXCLUDE (page_number, place) FROM catalog_entries

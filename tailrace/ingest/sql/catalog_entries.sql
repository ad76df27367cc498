-- uses: catalog_pages, catalog_elements
SELECT * EXCLUDE (is_newest) FROM catalog_elements
WHERE is_newest AND NOT EXISTS (FROM catalog_pages p WHERE p.is_newest AND NOT p.is_good)

-- uses: ingest_precipitation_daily, merge_reservoir_stats, unnest_area_lists, load_responses
-- uses: well_formed_pages
WITH precipitation AS (FROM ingest_precipitation_daily),
     reservoir_stats AS (FROM merge_reservoir_stats),
     kept_areas AS (
         FROM areas_elspot WHERE NOT EXISTS (FROM well_formed_pages WHERE resource = 'areas')
     ),
     areas_elspot AS (
         FROM unnest_area_lists WHERE child_table = 'areas_elspot' UNION ALL BY NAME FROM kept_areas
     )
FROM ({rpt_biggest_changes})
WHERE NOT EXISTS (FROM load_responses WHERE load_name = 'daily' AND outcome = 'failed')

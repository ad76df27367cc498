-- uses: dim_el_area, rpt_reservoir_trends, rpt_precipitation_trends, rpt_biggest_changes
SELECT model,
       CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END
           AS layer,
       if(layer = 'marts', 'table', 'view') AS materialization, row_count
FROM (VALUES
    ('stg_areas', (SELECT count(*) FROM stg_areas)),
    ('stg_precipitation', (SELECT count(*) FROM stg_precipitation)),
    ('stg_reservoir_stats', (SELECT count(*) FROM stg_reservoir_stats)),
    ('stg_reservoir_min_max_median', (SELECT count(*) FROM stg_reservoir_min_max_median)),
    ('int_stations', (SELECT count(*) FROM int_stations)),
    ('int_dimensions', (SELECT count(*) FROM dim_el_area)),
    ('int_precipitation_weekly', (SELECT count(*) FROM int_precipitation_weekly)),
    ('int_reservoir_enriched', (SELECT count(*) FROM int_reservoir_enriched)),
    ('dim_el_area', (SELECT count(*) FROM dim_el_area)),
    ('fct_reservoir_weekly', (SELECT count(*) FROM fct_reservoir_weekly)),
    ('rpt_reservoir_trends', (SELECT count(*) FROM rpt_reservoir_trends)),
    ('rpt_precipitation_trends', (SELECT count(*) FROM rpt_precipitation_trends)),
    ('rpt_biggest_changes', (SELECT count(*) FROM rpt_biggest_changes))
) counts(model, row_count)

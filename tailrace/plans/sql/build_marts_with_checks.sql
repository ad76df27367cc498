-- uses: build_marts, run_data_checks
WITH RECURSIVE reads AS (
    SELECT model, unnest(sources) AS source
    FROM (VALUES
        ('int_stations', ['stg_precipitation']),
        ('int_precipitation_weekly', ['stg_precipitation']),
        ('int_dimensions', ['stg_precipitation', 'stg_areas']),
        ('int_reservoir_enriched', ['stg_reservoir_stats', 'stg_reservoir_min_max_median']),
        ('dim_el_area', ['int_dimensions']),
        ('fct_reservoir_weekly', ['int_reservoir_enriched']),
        ('rpt_reservoir_trends', ['dim_el_area', 'fct_reservoir_weekly']),
        ('rpt_precipitation_trends', ['dim_el_area', 'int_precipitation_weekly']),
        ('rpt_biggest_changes', ['dim_el_area', 'fct_reservoir_weekly', 'int_precipitation_weekly'])
    ) lineage(model, sources)
), failed AS (
    SELECT model, count(*) AS checks FROM run_data_checks WHERE NOT passed GROUP BY model
), skipped(model) AS (
    SELECT reads.model FROM reads JOIN failed ON failed.model = reads.source
    UNION
    SELECT reads.model FROM reads JOIN skipped ON skipped.model = reads.source
)
SELECT model, if(checks IS NULL, 'passed', 'failed') AS status,
       coalesce(checks, 0) AS failed_checks, row_count
FROM build_marts
ANTI JOIN skipped USING (model)
LEFT JOIN failed USING (model)
UNION ALL
SELECT model, 'skipped', NULL, NULL FROM skipped

-- uses: rpt_reservoir_trends, rpt_precipitation_trends, rpt_biggest_changes, year_range
WITH offered AS (
    SELECT 'rpt_reservoir_trends' AS report, area_name, iso_year FROM rpt_reservoir_trends
    UNION
    SELECT 'rpt_precipitation_trends', area_name, iso_year FROM rpt_precipitation_trends
    UNION
    SELECT 'rpt_biggest_changes', area_name, iso_year FROM rpt_biggest_changes
)
SELECT report, 'area' AS option_kind,
       dense_rank() OVER (PARTITION BY report ORDER BY area_name)::INT AS position,
       area_name AS option_value
FROM offered
WHERE area_name IS NOT NULL
UNION
SELECT report, 'year', dense_rank() OVER (PARTITION BY report ORDER BY iso_year DESC)::INT,
       iso_year::VARCHAR
FROM offered
UNION
SELECT 'rpt_reservoir_trends', unnest(['min_year', 'max_year']), 1, unnest([min_year, max_year])
FROM year_range

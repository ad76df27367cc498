-- uses: dim_el_area, rpt_reservoir_trends, rpt_precipitation_trends, rpt_biggest_changes
SELECT 'areas' AS extract_name, 5 AS column_count, count(*) AS row_count,
       count(DISTINCT el_area) AS area_count, NULL::DATE AS first_date, NULL::DATE AS last_date
FROM dim_el_area
UNION ALL
SELECT 'reservoir_trends', 19, count(*), count(DISTINCT el_area),
       min(observation_date), max(observation_date)
FROM rpt_reservoir_trends
UNION ALL
SELECT 'precipitation_trends', 15, count(*), count(DISTINCT el_area),
       min(week_start_date), max(week_start_date)
FROM rpt_precipitation_trends
UNION ALL
SELECT 'biggest_changes', 9, count(*), count(DISTINCT el_area),
       min(observation_date), max(observation_date)
FROM rpt_biggest_changes

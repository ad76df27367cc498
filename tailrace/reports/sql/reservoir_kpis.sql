-- uses: rpt_reservoir_trends, selected_reservoir_weeks
SELECT area_name, min(fill_pct) AS min_fill, max(fill_pct) AS max_fill,
       round(sum(round(100 * fill_pct)) / (10 * count(fill_pct))) / 10 AS avg_fill,
       min(observation_date) AS period_start, max(observation_date) AS period_end
FROM (SELECT DISTINCT area_name FROM rpt_reservoir_trends WHERE area_name IS NOT NULL)
LEFT JOIN selected_reservoir_weeks USING (area_name)
GROUP BY area_name

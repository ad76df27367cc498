-- uses: rpt_precipitation_trends, selected_precipitation_weeks
SELECT area_name, round(sum(round(10 * weekly_precipitation_mm)) / 10) AS total_mm,
       max(weekly_precipitation_mm) AS max_week_mm,
       round(avg(round(10 * weekly_precipitation_mm))) / 10 AS avg_week_mm,
       max(max_daily_precipitation_mm) AS max_day_mm,
       round(avg(round(10 * avg_rainy_days))) / 10 AS avg_rainy_days_per_week
FROM (SELECT DISTINCT area_name FROM rpt_precipitation_trends WHERE area_name IS NOT NULL)
LEFT JOIN selected_precipitation_weeks USING (area_name)
GROUP BY area_name

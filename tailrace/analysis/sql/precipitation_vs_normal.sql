-- uses: station_weekly
WITH bands AS (
    SELECT el_area, station_id, iso_week, count(*) AS years,
           min(weekly_precipitation_mm) AS hist_min_mm,
           median(round(10 * weekly_precipitation_mm)) / 10 AS hist_median_mm,
           max(weekly_precipitation_mm) AS hist_max_mm
    FROM station_weekly
    GROUP BY ALL
)
SELECT el_area, station_id, iso_year, iso_week, weekly_precipitation_mm, years, COLUMNS('^hist_'),
       round(100 * (weekly_precipitation_mm - hist_median_mm)) / 100 AS mm_vs_median
FROM station_weekly
JOIN bands USING (el_area, station_id, iso_week)

-- uses: station_weekly
-- Means are taken of whole tenths, so that a tie is exactly a half.
SELECT el_area, iso_year, iso_week,
       min(week_start_date) AS week_start_date, max(week_end_date) AS week_end_date,
       count(*) AS station_count,
       round(sum(round(10 * s.weekly_precipitation_mm)) / count(*)) / 10 AS weekly_precipitation_mm,
       round(sum(round(10 * s.avg_daily_precipitation_mm)) / count(*)) / 10
           AS avg_daily_precipitation_mm,
       max(s.max_daily_precipitation_mm) AS max_daily_precipitation_mm,
       round(sum(10 * rainy_days) / count(*)) / 10 AS avg_rainy_days,
       min(s.weekly_precipitation_mm) AS min_station_weekly_mm,
       max(s.weekly_precipitation_mm) AS max_station_weekly_mm,
       round(sum(10 * days_with_data) / count(*)) / 10 AS avg_days_with_data
FROM station_weekly s
GROUP BY ALL

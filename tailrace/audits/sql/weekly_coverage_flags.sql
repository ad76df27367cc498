-- uses: station_weekly, int_precipitation_weekly
SELECT el_area, iso_year, iso_week, station_count, avg_days_with_data,
       count(station_id) AS registered_stations,
       count(station_id) FILTER (days_with_data IS NULL) AS silent_stations,
       avg_days_with_data < 7 AS is_incomplete,
       round(10 * (max_station_weekly_mm - min_station_weekly_mm)) / 10 AS spread_mm
FROM int_precipitation_weekly
LEFT JOIN station_registry USING (el_area)
LEFT JOIN station_weekly USING (el_area, station_id, iso_year, iso_week)
GROUP BY ALL

-- uses: int_precipitation_weekly, area_names
-- uses: precipitation_yoy, ytd_precipitation, precip_moving_average
SELECT el_area, area_name, w.* EXCLUDE (el_area, min_station_weekly_mm, max_station_weekly_mm),
       precip_mm_prev_year, precip_yoy_change_mm, ytd_cumulative_precipitation_mm, precip_12w_avg_mm
FROM int_precipitation_weekly w
JOIN precipitation_yoy USING (el_area, iso_year, iso_week)
JOIN ytd_precipitation USING (el_area, iso_year, iso_week)
JOIN precip_moving_average USING (el_area, iso_year, iso_week)
LEFT JOIN area_names USING (el_area)

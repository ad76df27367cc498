-- uses: selected_precipitation_weeks
SELECT el_area, area_name, week_start_date, precip_yoy_change_mm
FROM selected_precipitation_weeks
WHERE precip_mm_prev_year IS NOT NULL

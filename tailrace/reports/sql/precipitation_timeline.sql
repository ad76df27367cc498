-- uses: selected_precipitation_weeks
SELECT el_area, area_name, week_start_date, weekly_precipitation_mm, precip_12w_avg_mm,
       precip_mm_prev_year, precip_yoy_change_mm, max_daily_precipitation_mm, avg_rainy_days
FROM selected_precipitation_weeks

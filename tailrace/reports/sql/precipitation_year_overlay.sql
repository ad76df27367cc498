-- uses: selected_precipitation_weeks
SELECT el_area, area_name, iso_week, iso_year::VARCHAR AS iso_year, weekly_precipitation_mm,
       ytd_cumulative_precipitation_mm
FROM selected_precipitation_weeks

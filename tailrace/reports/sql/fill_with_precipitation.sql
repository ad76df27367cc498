-- uses: recent_reservoir_weeks, weekly_totals
SELECT el_area, area_name, observation_date, fill_pct, weekly_precipitation_mm
FROM recent_reservoir_weeks
JOIN weekly_totals USING (el_area, iso_year, iso_week)
WHERE area_name IS NOT NULL

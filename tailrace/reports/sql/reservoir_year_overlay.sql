-- uses: selected_reservoir_weeks
SELECT el_area, area_name, iso_week, iso_year::VARCHAR AS iso_year, observation_date, fill_pct
FROM selected_reservoir_weeks
WHERE iso_week <= 53

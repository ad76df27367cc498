-- uses: recent_reservoir_weeks
SELECT el_area, observation_date, area_name, fill_pct FROM recent_reservoir_weeks

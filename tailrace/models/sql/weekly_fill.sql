-- uses: reservoir_weeks
SELECT el_area, observation_date, iso_year, iso_week, fill_pct FROM reservoir_weeks

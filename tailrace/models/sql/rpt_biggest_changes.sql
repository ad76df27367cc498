-- uses: reservoir_weeks, int_precipitation_weekly, area_names
SELECT el_area, area_name, events.* EXCLUDE (el_area)
FROM (
    SELECT el_area, iso_year, iso_week, observation_date, 'reservoir_fill_change' AS change_type,
           fill_pct_change, fill_pct
    FROM reservoir_weeks
    WHERE fill_pct_change IS NOT NULL
    UNION ALL BY NAME
    SELECT el_area, iso_year, iso_week, week_start_date AS observation_date,
           'precipitation_peak' AS change_type, weekly_precipitation_mm
    FROM int_precipitation_weekly
) events
LEFT JOIN area_names USING (el_area)

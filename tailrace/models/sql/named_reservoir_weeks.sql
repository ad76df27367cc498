-- uses: reservoir_weeks, area_names
SELECT el_area, area_name, w.* EXCLUDE (el_area)
FROM reservoir_weeks w
LEFT JOIN area_names USING (el_area)

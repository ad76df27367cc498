-- uses: selected_reservoir_weeks
SELECT * FROM selected_reservoir_weeks WHERE area_name = 'Øvre Bræmark'

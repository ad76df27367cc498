-- uses: named_reservoir_weeks
SELECT DISTINCT area_name FROM named_reservoir_weeks WHERE area_name IS NOT NULL

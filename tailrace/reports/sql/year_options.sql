-- uses: reservoir_weeks
SELECT DISTINCT iso_year::VARCHAR AS iso_year FROM reservoir_weeks

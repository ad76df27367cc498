-- uses: reservoir_weeks
SELECT min(iso_year)::VARCHAR AS min_year, max(iso_year)::VARCHAR AS max_year FROM reservoir_weeks

-- uses: rpt_reservoir_trends
SELECT * FROM rpt_reservoir_trends WHERE area_name IS NOT NULL AND iso_year BETWEEN 2019 AND 2024

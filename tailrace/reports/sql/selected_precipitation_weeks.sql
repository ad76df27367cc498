-- uses: rpt_precipitation_trends
SELECT * FROM rpt_precipitation_trends
WHERE area_name IS NOT NULL AND iso_year BETWEEN 2019 AND 2024

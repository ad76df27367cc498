-- uses: rpt_precipitation_trends
SELECT * EXCLUDE (avg_days_with_data) FROM rpt_precipitation_trends

-- uses: rpt_reservoir_trends
SELECT * FROM rpt_reservoir_trends QUALIFY max(iso_year) OVER () - iso_year < 3

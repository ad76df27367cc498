-- uses: rpt_reservoir_trends
SELECT * FROM rpt_reservoir_trends

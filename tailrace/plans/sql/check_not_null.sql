-- uses: stg_reservoir_stats
SELECT * FROM stg_reservoir_stats WHERE observation_date IS NULL

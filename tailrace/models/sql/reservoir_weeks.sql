-- uses: stg_reservoir_stats
SELECT * FROM stg_reservoir_stats WHERE COLUMNS('^(observation_date|iso_)') IS NOT NULL

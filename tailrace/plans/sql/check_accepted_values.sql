-- uses: stg_reservoir_stats
SELECT * FROM stg_reservoir_stats WHERE area_number NOT BETWEEN 1 AND 5

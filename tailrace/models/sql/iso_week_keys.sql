-- uses: stg_precipitation
SELECT *, isoyear(observation_date)::INT AS iso_year, week(observation_date)::INT AS iso_week
FROM stg_precipitation

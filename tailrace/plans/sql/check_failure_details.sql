-- uses: declared_checks, dim_el_area, int_precipitation_weekly, fct_reservoir_weekly
WITH checked_columns AS (
    SELECT 'stg_precipitation' AS model, observation_date, precipitation_mm FROM stg_precipitation
    WHERE observation_date IS NULL OR precipitation_mm IS NULL
    UNION ALL BY NAME
    SELECT 'stg_reservoir_stats' AS model, el_area, observation_date FROM stg_reservoir_stats
    UNION ALL BY NAME
    SELECT 'stg_reservoir_min_max_median' AS model, el_area, iso_week
    FROM stg_reservoir_min_max_median
    UNION ALL BY NAME
    SELECT 'int_stations' AS model, station_id FROM int_stations
    UNION ALL BY NAME
    SELECT 'int_precipitation_weekly' AS model, el_area FROM int_precipitation_weekly
    UNION ALL BY NAME
    SELECT unnest(['int_dimensions', 'dim_el_area']) AS model, el_area FROM dim_el_area
    UNION ALL BY NAME
    SELECT unnest(['int_reservoir_enriched', 'fct_reservoir_weekly']) AS model, el_area,
           observation_date
    FROM fct_reservoir_weekly
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM checked_columns)
    UNPIVOT INCLUDE NULLS (failing_value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
)
SELECT model, column_name, check_name, failing_value, count(*) AS row_count
FROM cells
JOIN declared_checks USING (model, column_name)
GROUP BY model, column_name, check_name, failing_value
HAVING CASE check_name
    WHEN 'not_null' THEN failing_value IS NULL
    WHEN 'unique' THEN failing_value IS NOT NULL AND count(*) > 1
    ELSE failing_value NOT IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5') END

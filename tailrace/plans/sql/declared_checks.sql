SELECT model, unnest(columns) AS column_name, check_name
FROM (VALUES
    ('stg_precipitation', 'not_null', ['observation_date', 'precipitation_mm']),
    ('stg_reservoir_stats', 'not_null', ['el_area', 'observation_date']),
    ('stg_reservoir_stats', 'accepted_values', ['el_area']),
    ('stg_reservoir_min_max_median', 'not_null', ['el_area', 'iso_week']),
    ('stg_reservoir_min_max_median', 'accepted_values', ['el_area']),
    ('int_stations', 'not_null', ['station_id']),
    ('int_stations', 'unique', ['station_id']),
    ('int_dimensions', 'not_null', ['el_area']),
    ('int_dimensions', 'unique', ['el_area']),
    ('int_precipitation_weekly', 'not_null', ['el_area']),
    ('int_reservoir_enriched', 'not_null', ['el_area', 'observation_date']),
    ('dim_el_area', 'not_null', ['el_area']),
    ('dim_el_area', 'unique', ['el_area']),
    ('fct_reservoir_weekly', 'not_null', ['el_area', 'observation_date'])
) checks(model, check_name, columns)

WITH days AS (
    SELECT DISTINCT ON (station_id, reference_time)
           station_id, station_name, el_area, reference_time AS valid_from
    FROM precipitation
    ORDER BY ingested_at DESC NULLS LAST, station_name DESC, el_area DESC
), starts AS (
    SELECT * FROM days
    QUALIFY [station_name, el_area] IS DISTINCT FROM
            lag([station_name, el_area]) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts

WITH dates AS (
    SELECT station_id, reference_time, if(max(precipitation_mm) > 0, 'rainy', 'dry') AS kind
    FROM precipitation
    WHERE quality_code = 0 AND precipitation_mm IS NOT NULL
    GROUP BY ALL
), anchored AS (
    SELECT *, reference_time - row_number() OVER series::INT AS anchor
    FROM dates
    WINDOW series AS (PARTITION BY station_id, kind ORDER BY reference_time)
)
SELECT DISTINCT ON (station_id, kind) station_id, kind, min(reference_time) AS start_date,
       max(reference_time) AS end_date, count(*)::INT AS days
FROM anchored
GROUP BY station_id, kind, anchor
ORDER BY days DESC, start_date

-- uses: discover_stations
SELECT coalesce(el_area, '??') AS el_area, false AS is_total, count(*) AS station_count
FROM discover_stations
GROUP BY 1
UNION ALL
SELECT 'ALL', true, count(*) FROM discover_stations

SELECT p.* REPLACE (
    coalesce(r.station_name, 'Unknown') AS station_name, coalesce(r.el_area, '??') AS el_area
)
FROM precipitation p
LEFT JOIN station_registry r USING (station_id)

-- uses: stg_areas, int_stations
SELECT *,
       (SELECT count(DISTINCT station_id) FROM int_stations s WHERE s.el_area = a.el_area)
           AS weather_station_count
FROM stg_areas a

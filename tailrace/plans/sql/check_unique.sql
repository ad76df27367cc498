-- uses: int_stations
SELECT * FROM int_stations QUALIFY count(station_id) OVER (PARTITION BY station_id) > 1

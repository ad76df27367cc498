SELECT station_id, station_name, el_area
FROM precipitation
GROUP BY ALL
HAVING count(precipitation_mm) > 0

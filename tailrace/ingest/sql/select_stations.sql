SELECT * FROM station_registry WHERE el_area IN ('NO1', 'NO3')

-- uses: scan_station_catalog
SELECT * FROM scan_station_catalog WHERE is_active

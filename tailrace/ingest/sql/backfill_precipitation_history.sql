-- uses: written_readings
SELECT * EXCLUDE (load_name) FROM written_readings WHERE load_name = 'history'

-- uses: load_responses, load_readings
SELECT * EXCLUDE (requested_area)
FROM load_readings
ANTI JOIN (SELECT load_name FROM load_responses WHERE outcome = 'failed') USING (load_name)

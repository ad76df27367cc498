-- uses: week_records
WITH incoming AS (SELECT * EXCLUDE (resource) FROM week_records WHERE resource = 'reservoir_stats')
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM reservoir_stats ANTI JOIN incoming USING (dato_id, omr_type, omrnr)

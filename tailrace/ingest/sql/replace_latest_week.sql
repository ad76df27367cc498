-- uses: week_records
SELECT * EXCLUDE (resource, loaded_at)
FROM week_records
WHERE resource = 'reservoir_stats_latest_week'

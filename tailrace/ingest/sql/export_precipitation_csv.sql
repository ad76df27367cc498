-- uses: backfill_precipitation_history
SELECT * EXCLUDE (ingested_at) FROM backfill_precipitation_history

-- uses: ranked_events
SELECT * EXCLUDE (weekly_precipitation_mm) FROM ranked_events WHERE fill_pct_change IS NOT NULL

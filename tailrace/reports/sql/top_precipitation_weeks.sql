-- uses: ranked_events
SELECT * EXCLUDE (fill_pct_change, fill_pct) FROM ranked_events WHERE fill_pct_change IS NULL

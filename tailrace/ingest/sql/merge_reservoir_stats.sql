-- uses: stream_merge_reservoir_stats
SELECT * EXCLUDE (loaded_at) FROM stream_merge_reservoir_stats

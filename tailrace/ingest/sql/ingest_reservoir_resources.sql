-- uses: merge_reservoir_stats, replace_latest_week, merge_reservoir_bands, page_records
SELECT *, NULL::VARCHAR AS error
FROM (VALUES
    ('reservoir_stats', (SELECT count(*) FROM merge_reservoir_stats)),
    ('reservoir_stats_latest_week', (SELECT count(*) FROM replace_latest_week)),
    ('reservoir_min_max_median', (SELECT count(*) FROM merge_reservoir_bands)),
    ('areas', (SELECT count(*) FROM page_records WHERE resource = 'areas' AND is_newest_load))
) counts(table_name, row_count)

-- uses: fill_statuses
SELECT * REPLACE (
    if(fill_pct_vs_median + hist_min_fill_pct + hist_max_fill_pct IS NULL, 'unknown', fill_status)
        AS fill_status
)
FROM fill_statuses

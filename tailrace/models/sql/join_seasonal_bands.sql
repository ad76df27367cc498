-- uses: weekly_fill, stg_reservoir_min_max_median
SELECT w.*, COLUMNS('.*_fill_pct') AS "hist_\0",
       round(100 * (fill_pct - median_fill_pct)) / 100 AS fill_pct_vs_median
FROM weekly_fill w
LEFT JOIN stg_reservoir_min_max_median USING (el_area, iso_week)

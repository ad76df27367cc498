-- uses: fct_reservoir_weekly
SELECT el_area, iso_week, count(*) AS observations, min(fill_pct) AS min_fill_pct,
       median(round(100 * fill_pct)) / 100 AS median_fill_pct, max(fill_pct) AS max_fill_pct,
       hist_median_fill_pct AS supplied_median_pct,
       round(1000 * (median_fill_pct - hist_median_fill_pct)) / 1000 AS median_shift
FROM fct_reservoir_weekly
WHERE fill_pct IS NOT NULL
GROUP BY el_area, iso_week, hist_median_fill_pct

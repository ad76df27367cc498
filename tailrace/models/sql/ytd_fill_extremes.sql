-- uses: weekly_fill
SELECT *, min(fill_pct) OVER so_far AS ytd_min_fill_pct,
       max(fill_pct) OVER so_far AS ytd_max_fill_pct
FROM weekly_fill
WINDOW so_far AS (PARTITION BY el_area, iso_year ORDER BY iso_week, observation_date)

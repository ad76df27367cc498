-- uses: weekly_fill
SELECT *, round(avg(round(100 * fill_pct)) OVER recent) / 100 AS fill_pct_12w_avg
FROM weekly_fill
WINDOW recent AS (PARTITION BY el_area ORDER BY observation_date ROWS 11 PRECEDING)

-- uses: weekly_totals
SELECT *, round(avg(round(10 * weekly_precipitation_mm)) OVER recent) / 10 AS precip_12w_avg_mm
FROM weekly_totals
WINDOW recent AS (PARTITION BY el_area ORDER BY iso_year, iso_week ROWS 11 PRECEDING)

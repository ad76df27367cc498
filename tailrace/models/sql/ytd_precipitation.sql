-- uses: weekly_totals
SELECT *, sum(round(10 * weekly_precipitation_mm)) OVER so_far / 10
              AS ytd_cumulative_precipitation_mm
FROM weekly_totals
WINDOW so_far AS (PARTITION BY el_area, iso_year ORDER BY iso_week)

-- uses: rpt_biggest_changes
WITH candidates AS (
    SELECT *, 'rise' AS category, fill_pct_change AS amount, -fill_pct_change AS sort_key
    FROM rpt_biggest_changes WHERE fill_pct_change > 0
    UNION ALL
    SELECT *, 'fall', fill_pct_change, fill_pct_change
    FROM rpt_biggest_changes WHERE fill_pct_change < 0
    UNION ALL
    SELECT *, 'wettest', weekly_precipitation_mm, -weekly_precipitation_mm
    FROM rpt_biggest_changes WHERE change_type = 'precipitation_peak'
)
SELECT el_area, iso_year, category,
       row_number() OVER (
           PARTITION BY el_area, iso_year, category ORDER BY sort_key, observation_date
       )::INT AS rank,
       iso_week, observation_date, amount
FROM candidates
QUALIFY rank <= 5

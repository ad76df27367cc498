-- uses: fct_reservoir_weekly
WITH marked AS (
    SELECT *, fill_status IN ('historic_low', 'below_normal') AS is_low,
           observation_date - lag(observation_date) OVER by_date > 10 AS follows_gap
    FROM fct_reservoir_weekly
    WINDOW by_date AS (PARTITION BY el_area ORDER BY observation_date)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap OR NOT is_low) OVER by_date AS breaks_so_far
    FROM marked
    WINDOW by_date AS (PARTITION BY el_area ORDER BY observation_date)
)
SELECT el_area, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*) AS weeks, count(*) FILTER (fill_status = 'historic_low') AS historic_low_weeks,
       min(fill_pct) AS min_fill_pct, min(fill_pct_vs_median) AS worst_vs_median
FROM numbered
WHERE is_low
GROUP BY el_area, breaks_so_far

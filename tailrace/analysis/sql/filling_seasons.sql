-- uses: weekly_fill
WITH lows AS (
    SELECT el_area, year(observation_date)::INT AS calendar_year,
           first_value(observation_date ORDER BY fill_pct, observation_date) OVER so_far
               AS low_date,
           min(fill_pct) OVER so_far AS low_fill_pct,
           observation_date AS peak_date, fill_pct AS peak_fill_pct
    FROM weekly_fill
    WHERE fill_pct IS NOT NULL
    WINDOW so_far AS (PARTITION BY el_area, year(observation_date) ORDER BY observation_date)
)
SELECT DISTINCT ON (el_area, calendar_year)
       *, round(100 * (peak_fill_pct - low_fill_pct)) / 100 AS rise
FROM lows
WHERE peak_fill_pct > low_fill_pct
ORDER BY rise DESC, peak_date

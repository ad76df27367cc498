-- uses: reservoir_weeks, weekly_totals
SELECT r.el_area, lag_weeks, count(*) AS pairs,
       CASE WHEN count(DISTINCT fill_pct_change) > 1 AND count(DISTINCT weekly_precipitation_mm) > 1
            THEN corr(fill_pct_change, weekly_precipitation_mm) END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS lag_weeks FROM reservoir_weeks) r
JOIN weekly_totals p
    ON p.el_area = r.el_area
    AND 100 * p.iso_year + p.iso_week = yearweek(observation_date - 7 * lag_weeks)
WHERE fill_pct_change IS NOT NULL
GROUP BY ALL

-- uses: reservoir_weeks
WITH latest AS (
    SELECT DISTINCT ON (el_area, iso_year, iso_week) iso_year, iso_week,
           round(1000 * fill_twh) AS fill_gwh, round(1000 * capacity_twh) AS capacity_gwh
    FROM reservoir_weeks
    WHERE fill_twh IS NOT NULL AND capacity_twh IS NOT NULL
    ORDER BY observation_date DESC
), totals AS (
    SELECT iso_year, iso_week, count(*) AS area_count, sum(fill_gwh) / 1000 AS fill_twh,
           sum(capacity_gwh) / 1000 AS capacity_twh,
           round(10000 * sum(fill_gwh) / nullif(sum(capacity_gwh), 0)) / 100 AS fill_pct
    FROM latest
    GROUP BY ALL
)
SELECT totals.*, earlier.fill_pct AS fill_pct_prev_year
FROM totals
LEFT JOIN totals earlier
    ON earlier.iso_year = totals.iso_year - 1 AND earlier.iso_week = totals.iso_week

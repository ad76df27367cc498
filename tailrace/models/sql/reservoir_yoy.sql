-- uses: weekly_fill
SELECT *, round(100 * (fill_pct - fill_pct_prev_year)) / 100 AS fill_pct_yoy_change
FROM weekly_fill w
LEFT JOIN LATERAL (
    SELECT fill_pct AS fill_pct_prev_year FROM weekly_fill
    WHERE el_area = w.el_area AND iso_week = w.iso_week AND iso_year = w.iso_year - 1
    ORDER BY observation_date DESC LIMIT 1
) ON true

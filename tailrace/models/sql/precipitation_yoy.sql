-- uses: weekly_totals
SELECT *, round(10 * (weekly_precipitation_mm - precip_mm_prev_year)) / 10 AS precip_yoy_change_mm
FROM weekly_totals w
LEFT JOIN LATERAL (
    SELECT weekly_precipitation_mm AS precip_mm_prev_year FROM weekly_totals
    WHERE el_area = w.el_area AND iso_week = w.iso_week AND iso_year = w.iso_year - 1
) ON true

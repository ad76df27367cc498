-- uses: rpt_precipitation_trends, ingest_precipitation_range
WITH refreshed AS (
    WITH precipitation AS (FROM ingest_precipitation_range)
    FROM ({rpt_precipitation_trends})
)
SELECT el_area, iso_year, iso_week,
       if(earlier.station_count IS NULL, 'insert', 'update') AS change_kind,
       changed.weekly_precipitation_mm, changed.precip_mm_prev_year, changed.precip_yoy_change_mm,
       changed.ytd_cumulative_precipitation_mm, changed.precip_12w_avg_mm
FROM (FROM refreshed EXCEPT FROM rpt_precipitation_trends) changed
LEFT JOIN rpt_precipitation_trends earlier USING (el_area, iso_year, iso_week)
UNION ALL BY NAME
SELECT el_area, iso_year, iso_week, 'delete' AS change_kind
FROM rpt_precipitation_trends
ANTI JOIN refreshed USING (el_area, iso_year, iso_week)

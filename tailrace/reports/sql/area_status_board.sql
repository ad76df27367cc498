-- uses: rpt_reservoir_trends, rpt_precipitation_trends
SELECT el_area, coalesce(r.area_name, p.area_name) AS area_name, observation_date, fill_pct,
       fill_status, fill_pct_yoy_change, week_start_date, weekly_precipitation_mm,
       ytd_cumulative_precipitation_mm
FROM (SELECT DISTINCT ON (el_area) * FROM rpt_reservoir_trends ORDER BY observation_date DESC) r
FULL JOIN (
    SELECT DISTINCT ON (el_area) * FROM rpt_precipitation_trends ORDER BY week_start_date DESC
) p USING (el_area)

-- uses: rpt_precipitation_trends
SELECT el_area, iso_year, iso_week, week_start_date, area_name, weekly_precipitation_mm,
       iso_year || ' ' || area_name AS series_label, ytd_cumulative_precipitation_mm
FROM rpt_precipitation_trends

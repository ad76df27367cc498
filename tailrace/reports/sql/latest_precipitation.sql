-- uses: rpt_precipitation_trends
SELECT el_area, area_name, week_start_date, weekly_precipitation_mm, COLUMNS('prev_year|yoy|ytd')
FROM rpt_precipitation_trends
QUALIFY rank() OVER (ORDER BY week_start_date DESC) = 1

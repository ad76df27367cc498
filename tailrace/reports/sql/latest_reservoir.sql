-- uses: rpt_reservoir_trends
SELECT el_area, area_name, observation_date, fill_pct, COLUMNS('prev_year|yoy'), fill_status,
       hist_median_fill_pct
FROM rpt_reservoir_trends
QUALIFY rank() OVER (ORDER BY observation_date DESC) = 1

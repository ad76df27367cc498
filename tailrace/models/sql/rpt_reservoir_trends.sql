-- uses: fct_reservoir_weekly, ytd_fill_extremes, fill_moving_average, area_names
SELECT el_area, area_name, f.iso_year, f.iso_week, observation_date, f.fill_pct, fill_twh,
       capacity_twh, fill_pct_change, fill_status, COLUMNS('^hist_'), fill_pct_vs_median,
       fill_pct_prev_year, fill_pct_yoy_change, COLUMNS('^ytd_'), fill_pct_12w_avg
FROM fct_reservoir_weekly f
JOIN ytd_fill_extremes USING (el_area, observation_date)
JOIN fill_moving_average USING (el_area, observation_date)
LEFT JOIN area_names USING (el_area)

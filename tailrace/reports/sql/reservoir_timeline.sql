-- uses: selected_reservoir_weeks
SELECT el_area, area_name, observation_date, fill_pct, COLUMNS('^hist_'), fill_pct_12w_avg,
       fill_pct_prev_year, fill_pct_change, fill_pct_yoy_change, fill_status
FROM selected_reservoir_weeks

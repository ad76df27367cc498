-- uses: reservoir_weeks, fill_statuses, reservoir_yoy
SELECT w.*, COLUMNS('^hist_'), fill_pct_prev_year, fill_pct_yoy_change, fill_pct_vs_median,
       fill_status
FROM reservoir_weeks w
JOIN fill_statuses USING (el_area, observation_date)
JOIN reservoir_yoy USING (el_area, observation_date)

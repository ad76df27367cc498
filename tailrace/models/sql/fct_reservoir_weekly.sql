-- uses: int_reservoir_enriched
SELECT el_area, observation_date, iso_year, iso_week, fill_pct, fill_twh, capacity_twh,
       fill_pct_change, COLUMNS('^hist_'), fill_pct_vs_median, fill_status, fill_pct_prev_year,
       fill_pct_yoy_change
FROM int_reservoir_enriched

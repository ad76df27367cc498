-- uses: slice_area_years
SELECT el_area, observation_date, fill_pct, fill_pct_change FROM slice_area_years

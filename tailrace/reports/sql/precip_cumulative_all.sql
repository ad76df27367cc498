-- uses: precipitation_overview
SELECT el_area, iso_week, series_label, ytd_cumulative_precipitation_mm FROM precipitation_overview

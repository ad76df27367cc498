-- uses: int_precipitation_weekly
SELECT el_area, iso_year, iso_week, weekly_precipitation_mm FROM int_precipitation_weekly

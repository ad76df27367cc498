-- uses: int_precipitation_weekly
SELECT * FROM int_precipitation_weekly

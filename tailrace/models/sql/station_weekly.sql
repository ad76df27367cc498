-- uses: iso_week_keys
SELECT el_area, station_id, iso_year, iso_week,
       min(observation_date) AS week_start_date, max(observation_date) AS week_end_date,
       count(*) AS days_with_data,
       round(sum(mm), 1)::DOUBLE AS weekly_precipitation_mm,
       sign(sum(mm)) * ((floor(20 * abs(sum(mm)))::HUGEINT + count(*)) // (2 * count(*))) / 10
           AS avg_daily_precipitation_mm,
       round(max(mm), 1)::DOUBLE AS max_daily_precipitation_mm,
       count(*) FILTER (precipitation_mm > 0) AS rainy_days
FROM (SELECT *, precipitation_mm::VARCHAR::DECIMAL(30, 20) AS mm FROM iso_week_keys)
WHERE is_verified
GROUP BY ALL

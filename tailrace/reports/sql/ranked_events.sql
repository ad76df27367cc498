-- uses: rpt_biggest_changes
SELECT area_name,
       row_number() OVER (
           PARTITION BY area_name, change_type
           ORDER BY coalesce(abs(fill_pct_change), weekly_precipitation_mm) DESC,
                    observation_date, el_area
       )::INT AS rank,
       el_area, iso_year::VARCHAR AS iso_year, observation_date, 'Uke ' || iso_week AS week_label,
       fill_pct_change, fill_pct, weekly_precipitation_mm
FROM rpt_biggest_changes e
WHERE area_name IS NOT NULL AND e.iso_year BETWEEN 2019 AND 2024
QUALIFY rank <= 20

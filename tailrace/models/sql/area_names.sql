-- uses: stg_areas
SELECT el_area, min(area_name) AS area_name FROM stg_areas GROUP BY el_area

SELECT 'NO' || omrnr AS el_area, iso_uke::INT AS iso_week,
       round(COLUMNS('^(min|max|median)_.*')::VARCHAR::DECIMAL(30, 20) * 100, 2)::DOUBLE
           AS "\1_fill_pct"
FROM reservoir_min_max_median
WHERE omr_type = 'EL'

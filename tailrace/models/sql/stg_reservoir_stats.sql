-- A double goes through text to become the decimal of its shortest spelling.
SELECT 'NO' || omrnr AS el_area, omrnr AS area_number,
       CASE WHEN dato_id SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(dato_id AS DATE) END
           AS observation_date,
       iso_aar::INT AS iso_year, iso_uke::INT AS iso_week,
       round(fyllingsgrad * 100, 2)::DOUBLE AS fill_pct,
       round(fyllingsgrad_forrige_uke * 100, 2)::DOUBLE AS fill_pct_prev_week,
       round(endring_fyllingsgrad * 100, 2)::DOUBLE AS fill_pct_change,
       round(kapasitet_t_wh, 3)::DOUBLE AS capacity_twh,
       round(fylling_t_wh, 3)::DOUBLE AS fill_twh
FROM (
    SELECT COLUMNS('^(dato|omr|iso)'), COLUMNS('fylling|kapasitet')::VARCHAR::DECIMAL(30, 20)
    FROM reservoir_stats
)
WHERE omr_type = 'EL'

WITH typed AS (
    SELECT COLUMNS('^(dato|omr|iso)'), COLUMNS('fylling|kapasitet')::VARCHAR::DECIMAL(19, 14),
           CASE WHEN dato_id SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(dato_id AS DATE) END AS d
    FROM reservoir_stats
), verdicts AS (
    SELECT dato_id, omr_type, omrnr,
           d IS NULL AS bad_date,
           d IS NOT NULL AND (iso_aar = isoyear(d) AND iso_uke = week(d)) IS NOT TRUE
               AS wrong_iso_week,
           count(iso_aar + iso_uke) OVER (PARTITION BY omr_type, omrnr, iso_aar, iso_uke) > 1
               AS repeated_week,
           fyllingsgrad < 0 OR fyllingsgrad > 1 AS fill_out_of_range,
           abs(endring_fyllingsgrad - fyllingsgrad + fyllingsgrad_forrige_uke) > 0.0001
               AS change_mismatch,
           abs(fylling_t_wh - fyllingsgrad * kapasitet_t_wh) > 0.001 AS energy_mismatch
    FROM typed
)
SELECT dato_id, omr_type, omrnr, rule
FROM verdicts UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (dato_id, omr_type, omrnr))))
WHERE is_broken

-- uses: page_records
-- The winning record of each key: over all loads for the weekly stats, else in the newest load.
SELECT resource, item ->> 'dato_Id' AS dato_id, item ->> 'omrType' AS omr_type,
       (item ->> 'omrnr')::BIGINT AS omrnr,
       (item ->> 'iso_aar')::BIGINT AS iso_aar, (item ->> 'iso_uke')::BIGINT AS iso_uke,
       (item ->> 'fyllingsgrad')::DOUBLE AS fyllingsgrad,
       (item ->> 'kapasitet_TWh')::DOUBLE AS kapasitet_t_wh,
       (item ->> 'fylling_TWh')::DOUBLE AS fylling_t_wh,
       (item ->> 'fyllingsgrad_forrige_uke')::DOUBLE AS fyllingsgrad_forrige_uke,
       (item ->> 'endring_fyllingsgrad')::DOUBLE AS endring_fyllingsgrad,
       (item ->> 'erForelopig')::BOOLEAN AS er_forelopig, loaded_at
FROM page_records
WHERE dato_id || omr_type || omrnr IS NOT NULL AND (resource = 'reservoir_stats' OR is_newest_load)
QUALIFY row_number() OVER (
    PARTITION BY resource, dato_id, omr_type, omrnr
    ORDER BY loaded_at DESC, response_id DESC, record_index DESC
) = 1

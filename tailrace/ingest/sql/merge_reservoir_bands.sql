-- uses: page_records
WITH incoming AS (
    SELECT item ->> 'omrType' AS omr_type, (item ->> 'omrnr')::BIGINT AS omrnr,
           (item ->> 'iso_uke')::BIGINT AS iso_uke,
           (item ->> 'minFyllingsgrad')::DOUBLE AS min_fyllingsgrad,
           (item ->> 'maxFyllingsgrad')::DOUBLE AS max_fyllingsgrad,
           (item ->> 'medianFyllingsGrad')::DOUBLE AS median_fyllings_grad
    FROM page_records
    WHERE resource = 'reservoir_min_max_median' AND omr_type || omrnr || iso_uke IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY omr_type, omrnr, iso_uke
        ORDER BY loaded_at DESC, response_id DESC, record_index DESC
    ) = 1
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM reservoir_min_max_median ANTI JOIN incoming USING (omr_type, omrnr, iso_uke)

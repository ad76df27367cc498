-- uses: merge_reservoir_stats
SELECT dato_id, omr_type, omrnr, stored::DOUBLE AS stored_fill_pct,
       landed::DOUBLE AS landed_fill_pct, (landed - stored)::DOUBLE AS revision
FROM (
    SELECT dato_id, omr_type, omrnr,
           round(s.fyllingsgrad::VARCHAR::DECIMAL(30, 20) * 100, 2) AS stored,
           round(m.fyllingsgrad::VARCHAR::DECIMAL(30, 20) * 100, 2) AS landed
    FROM reservoir_stats s
    JOIN merge_reservoir_stats m USING (dato_id, omr_type, omrnr)
)
WHERE stored IS DISTINCT FROM landed

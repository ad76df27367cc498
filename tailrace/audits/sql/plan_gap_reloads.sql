-- uses: station_gap_ranges
SELECT station_id, min(lacking) AS chunk_from, max(lacking) + 1 AS chunk_to,
       count(*) AS missing_days
FROM (SELECT *, gap_from + unnest(range(missing_days))::INT AS lacking FROM station_gap_ranges)
SEMI JOIN station_registry USING (station_id)
GROUP BY station_id, year(lacking)

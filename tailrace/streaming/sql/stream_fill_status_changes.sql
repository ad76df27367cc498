-- uses: classify_fill_status
SELECT el_area, observation_date, lag(observation_date) OVER by_date AS previous_date,
       lag(fill_status) OVER by_date AS previous_status, fill_status, fill_pct
FROM classify_fill_status
WHERE fill_status <> 'unknown'
WINDOW by_date AS (PARTITION BY el_area ORDER BY observation_date)
QUALIFY previous_status <> fill_status

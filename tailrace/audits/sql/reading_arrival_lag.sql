SELECT el_area, date_trunc('month', reference_time)::DATE AS month,
       count(*) FILTER (days < 2) AS by_next_day,
       count(*) FILTER (days >= 2 AND days < 8) AS within_week,
       count(*) FILTER (days >= 8) AS later,
       count(*) - count(days) AS unstamped, max(days)::INT AS max_lag_days
FROM (SELECT *, timezone('UTC', ingested_at)::DATE - reference_time AS days FROM precipitation)
GROUP BY ALL

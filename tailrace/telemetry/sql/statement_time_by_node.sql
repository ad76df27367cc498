-- uses: span_records, span_ancestry
WITH statements AS (
    SELECT trace_id, span_id,
           max(date_diff('millisecond', start_time_unix_nano, end_time_unix_nano)) AS ms
    FROM span_records
    WHERE record_type = 'SpanEnd' AND starts_with(span_name, 'Query executed')
    GROUP BY ALL
), nodes AS (
    SELECT trace_id, span_id AS node_span_id, min(span_name) AS node_name
    FROM span_records
    WHERE starts_with(span_name, 'Node evaluated')
    GROUP BY ALL
)
SELECT node_name, count(*) AS statements, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms
FROM statements
JOIN span_ancestry USING (trace_id, span_id)
LEFT JOIN nodes USING (trace_id, node_span_id)
GROUP BY node_name

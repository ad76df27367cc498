-- uses: span_records
SELECT trace_id, min(start_time_unix_nano) AS started_at, max(end_time_unix_nano) AS ended_at,
       count(ms) AS node_count,
       count(ms) FILTER (attributes.node_outcome = 'error') AS failed_nodes,
       coalesce(sum(ms), 0)::BIGINT AS node_ms,
       first(span_name ORDER BY ms DESC, span_name NULLS LAST) FILTER (ms IS NOT NULL)
           AS slowest_node,
       count(*) FILTER (record_type = 'SpanEnd' AND starts_with(span_name, 'Query executed'))
           AS query_count
FROM (SELECT *, if(record_type = 'SpanEnd', attributes.duration_ms, NULL) AS ms FROM span_records)
GROUP BY trace_id

SELECT span_name, node_outcome AS outcome, materialization AS mat, duration_ms AS ms, rows_affected
FROM (SELECT span_name, unnest(attributes) FROM run_spans WHERE record_type = 'SpanEnd')
WHERE duration_ms IS NOT NULL

SELECT DISTINCT * FROM run_spans
WHERE record_type IN ('SpanStart', 'SpanEnd') AND trace_id IS NOT NULL

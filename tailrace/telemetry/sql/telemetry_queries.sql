SELECT span_name AS query, attributes.query_outcome AS outcome,
       date_diff('millisecond', start_time_unix_nano, end_time_unix_nano) AS ms
FROM run_spans
WHERE record_type = 'SpanEnd' AND starts_with(span_name, 'Query executed')

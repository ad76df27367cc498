-- uses: span_records
SELECT trace_id, span_id, if(min(record_type) = 'SpanStart', 'no_end', 'no_start') AS state,
       min(span_name) AS span_name, min(start_time_unix_nano) AS started_at
FROM span_records
WHERE span_id IS NOT NULL
GROUP BY trace_id, span_id
HAVING count(DISTINCT record_type) = 1

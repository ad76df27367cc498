-- uses: span_records
-- The trees are walked down from their tops. A span that is never reached hangs on a cycle.
WITH RECURSIVE spans AS (
    SELECT trace_id, span_id, min(parent_span_id) AS parent,
           max(span_id) FILTER (starts_with(span_name, 'Node evaluated')) AS own_node
    FROM span_records
    WHERE span_id IS NOT NULL
    GROUP BY trace_id, span_id
), reached AS (
    SELECT trace_id, span_id, if(parent IS NULL, 'rooted', 'orphaned') AS state,
           span_id AS top_span_id, 0 AS depth, own_node AS node_span_id
    FROM spans s
    WHERE NOT EXISTS (FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent)
    UNION ALL
    SELECT s.trace_id, s.span_id, state, top_span_id, depth + 1, coalesce(own_node, node_span_id)
    FROM reached r
    JOIN spans s ON s.trace_id = r.trace_id AND s.parent = r.span_id
)
SELECT trace_id, span_id, coalesce(state, 'cyclic') AS state, top_span_id, depth, node_span_id
FROM spans
LEFT JOIN reached USING (trace_id, span_id)

"""Input table schemas, declared explicitly to avoid a schema inference job on every read."""

TABLE_SCHEMAS = {
    "precipitation": """
        station_id string, station_name string, el_area string, reference_time date,
        precipitation_mm double, quality_code int, ingested_at timestamp
    """,
    "station_registry": "station_id string, station_name string, el_area string",
    "reservoir_stats": """
        dato_id string, omr_type string, omrnr bigint, iso_aar bigint, iso_uke bigint,
        fyllingsgrad double, kapasitet_t_wh double, fylling_t_wh double,
        fyllingsgrad_forrige_uke double, endring_fyllingsgrad double
    """,
    "reservoir_min_max_median": """
        omr_type string, omrnr bigint, iso_uke bigint,
        min_fyllingsgrad double, max_fyllingsgrad double, median_fyllings_grad double
    """,
    "areas_elspot": """
        navn string, navn_langt string, beskrivelse string, omr_type string, omrnr bigint
    """,
    "observation_responses": """
        response_id bigint, station_id string, chunk_from date, chunk_to date,
        fetched_at timestamp, http_status int, body string
    """,
    "service_recordings": """
        recording_id bigint, station_ids array<string>, chunk_from date, chunk_to date,
        recorded_at timestamp, http_status int, body string
    """,
    "catalog_responses": """
        response_id bigint, page_number bigint, fetched_at timestamp, http_status int, body string
    """,
    "reservoir_responses": "response_id bigint, resource string, loaded_at timestamp, body string",
    "run_spans": """
        span_id bigint, parent_span_id bigint, trace_id string, record_type string,
        span_name string, start_time_unix_nano timestamp, end_time_unix_nano timestamp,
        attributes struct<
            node_outcome string, materialization string, duration_ms bigint,
            rows_affected bigint, query_outcome string
        >
    """,
}

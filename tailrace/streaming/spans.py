"""Match span start and end records from the build log as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.operators.merge import upsert_by_key
from tailrace.session import STATE_STORE_SETTINGS, apply_default_settings
from tailrace.sources.scratch import materialized
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import run_available_batches
from tailrace.telemetry.spans import SPAN_KEY, get_span_states


def update_unfinished_spans(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the table of spans that are missing a start or end record.

    Spans have no reliable date to partition by, so they are tracked in Spark's state store, where
    a batch touches only its own keys. Finished spans are retained so that a duplicate record cannot
    reopen them. State therefore grows without bound, so RocksDB is used unless the session
    configures another provider.
    """
    unfinished_table = warehouse.table("live/unfinished_spans")

    def merge_unfinished(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert_by_key(existing_df, updates_df, SPAN_KEY).filter(
            col("state").isNotNull()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(warehouse.spark, batch_df) as updates_df:
            unfinished_table.merge(updates_df, merge_unfinished)

    apply_default_settings(warehouse.spark, STATE_STORE_SETTINGS)
    run_available_batches(
        get_span_states(log), warehouse, "unfinished_spans", process_batch
    )
    return unfinished_table.read()

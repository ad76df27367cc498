"""Run a stream over the available files, and apply each micro-batch to a table exactly once.

These jobs set no watermark, because a reading may be corrected years later. Spark may replay the
last micro-batch after a restart, so batch processing must be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tailrace.operators.merge import union_all
from tailrace.sources.table import Periods, Table
from tailrace.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"


def run_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint, then stop."""
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{checkpoint_name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_running_aggregates(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> Periods:
    """Merge a batch into a table of running aggregates, and return the affected partitions.

    ``aggregate_fn`` must reduce its input to one row per key, keeping the same columns. The table
    is then the only state, and partitions with no new rows are skipped. Rewritten rows are tagged
    with the batch ID, which is used to detect replayed batches.
    """

    def aggregate_with_batch_id(df: DataFrame) -> DataFrame:
        return aggregate_fn(df).withColumn(
            BATCH_ID_COLUMN, lit(batch_id).cast("bigint")
        )

    if batch_id == 0:
        table.overwrite(aggregate_with_batch_id(batch_df))
        return None
    table.recover()
    periods = table.periods_of(batch_df)
    if table.read(periods).filter(col(BATCH_ID_COLUMN) == batch_id).isEmpty():
        table.rewrite(
            lambda existing_df: aggregate_with_batch_id(
                union_all([existing_df, batch_df])
            ),
            periods,
        )
    return periods

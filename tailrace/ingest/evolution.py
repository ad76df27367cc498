"""Replay the reservoir loads in order and log each table's schema evolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tailrace.functions.naming import quoted
from tailrace.ingest.inference import METADATA_COLUMNS
from tailrace.ingest.reservoir import RESOURCES, load_resources, loaded_at_epoch
from tailrace.sources.literals import create_literal_df
from tailrace.sources.warehouse import Warehouse

_LOG_SCHEMA = """
    loaded_at bigint, table_name string, column_name string, data_type string, is_new boolean,
    filled_rows bigint, row_count bigint
"""


def replay_loads(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the pages in one batch per ``loaded_at``, oldest first.

    Returns one row per column of each merged table after each load, with the column's data type,
    whether that load added it, and its non-null count.
    """
    tables = {r.name: warehouse.raw(r.name) for r in RESOURCES if r.is_merged}
    log_entries = []
    for (load_micros,) in sorted(pages.select(loaded_at_epoch()).distinct().collect()):
        previous_schemas = {
            name: table.column_types() for name, table in tables.items()
        }
        batch_df = pages.filter(col("loaded_at") == timestamp_micros(lit(load_micros)))
        load_resources(batch_df, warehouse, str(load_micros))
        for name, table in tables.items():
            table_df = table.read().drop(*METADATA_COLUMNS)
            dtypes = dict(table_df.dtypes)
            count_exprs = [
                F.count("*"),
                *(F.count(quoted(column)) for column in dtypes),
            ]
            row_count, *non_null_counts = table_df.select(*count_exprs).first()
            log_entries += [
                (
                    load_micros,
                    name,
                    column,
                    dtypes[column],
                    column not in previous_schemas[name],
                    count,
                    row_count,
                )
                for column, count in zip(dtypes, non_null_counts)
            ]
    log_df = create_literal_df(warehouse.spark, log_entries, _LOG_SCHEMA)
    return log_df.withColumn("loaded_at", timestamp_micros("loaded_at"))

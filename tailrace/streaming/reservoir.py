"""Streaming jobs that update tables from reservoir response pages and weekly reservoir stats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from tailrace.functions.conditions import all_not_null
from tailrace.functions.naming import quoted
from tailrace.ingest import reservoir as resources
from tailrace.ingest.reservoir import VERSION_COLUMNS, WEEKLY_STATS
from tailrace.models.reservoir import (
    BAND_COLUMNS,
    get_dated_weeks,
    with_seasonal_bands,
    with_fill_status,
)
from tailrace.models.staging import stage_bands, stage_reservoir_stats
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.merge import upsert_by_key, union_all
from tailrace.operators.ranking import first_per_group
from tailrace.sources.scratch import materialized
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import BATCH_ID_COLUMN, run_available_batches


def merge_weekly_stats(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert landed weekly records into the raw table and return it.

    Pages may arrive out of order. Each row stores its record version, so a late-arriving older
    page cannot overwrite it. New fields are added as columns, as in a batch load.
    """
    table = warehouse.raw(WEEKLY_STATS.name)
    key_cols = list(WEEKLY_STATS.key)

    def upsert_latest(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_keys_df = broadcast_if_small(batch_df.select(*key_cols))
        candidates_df = union_all(
            [existing_df.join(batch_keys_df, key_cols, "left_semi"), batch_df]
        )
        latest_df = first_per_group(
            candidates_df, key_cols, resources.latest_first_order()
        )
        return union_all(
            [existing_df.join(batch_keys_df, key_cols, "left_anti"), latest_df]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table = warehouse.quarantine(WEEKLY_STATS.name, f"stream_{batch_id}")
        with materialized(warehouse.spark, batch_df) as records_df:
            quarantine_table.overwrite(resources.rejected(records_df))
            versioned_df = resources.table_rows(
                resources.accepted(records_df), table, *VERSION_COLUMNS
            )
            table.merge(versioned_df, upsert_latest)

    run_available_batches(
        resources.decode_records(pages, WEEKLY_STATS),
        warehouse,
        "reservoir_stats",
        process_batch,
    )
    merged_df = table.read()
    return merged_df.select(
        *map(quoted, merged_df.drop(*VERSION_COLUMNS).columns), "loaded_at"
    )


def update_status_changes(
    stats: DataFrame, bands: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the table of weeks in which an area's fill status changed.

    Weeks with a null fill level or an incomplete band are skipped, so missing data raises no alert.
    A late-arriving week is ordered by date, and may add or retract the following week's change.
    Each area's latest status is stored separately, so history is read only for areas with late data.
    """
    date_col = col("observation_date")
    key_cols = ["el_area", "observation_date"]
    statuses_table = warehouse.table("live/fill_statuses", dated_by=date_col)
    changes_table = warehouse.table("live/fill_status_changes", dated_by=date_col)
    latest_statuses_table = warehouse.table("live/last_fill_statuses")

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return upsert_by_key(existing_df, batch_df, key_cols)

    def merge_changes(existing_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
        return upsert(existing_df, transitions_df).filter(
            col("fill_status") != col("previous_status")
        )

    def merge_latest_statuses(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return first_per_group(
            upsert(existing_df, batch_df), ["el_area"], [date_col.desc()]
        )

    def with_adjacent_weeks(incoming_df: DataFrame) -> DataFrame:
        """Return the incoming weeks plus enough history to find their previous and next weeks."""
        if not latest_statuses_table.exists():
            return incoming_df
        min_dates_df = incoming_df.groupBy("el_area").agg(
            F.min(date_col).alias("first_day")
        )
        latest_df = latest_statuses_table.read().join(min_dates_df, "el_area")
        recent_df = union_all([incoming_df, latest_df.drop("first_day")])
        late_areas_df = latest_df.filter(date_col >= col("first_day")).select("el_area")
        if late_areas_df.isEmpty():
            return recent_df
        history_df = statuses_table.read().join(late_areas_df, "el_area", "left_semi")
        return union_all(
            [recent_df.join(late_areas_df, "el_area", "left_anti"), history_df]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        with materialized(warehouse.spark, tagged_df) as incoming_df:
            statuses_table.merge(incoming_df, upsert)
            affected_df = _get_affected_transitions(
                with_adjacent_weeks(incoming_df), batch_id
            )
            with materialized(warehouse.spark, affected_df) as transitions_df:
                changes_table.merge(transitions_df, merge_changes)
            # Update this table last. If the batch is then replayed, its weeks count as late data.
            latest_statuses_table.merge(incoming_df, merge_latest_statuses)

    with_bands_df = with_seasonal_bands(
        get_dated_weeks(stage_reservoir_stats(stats)), stage_bands(bands)
    )
    stream_df = with_fill_status(
        with_bands_df.filter(all_not_null(["fill_pct", *BAND_COLUMNS]))
    )
    run_available_batches(
        stream_df.select(*key_cols, "fill_status", "fill_pct"),
        warehouse,
        "fill_status_changes",
        process_batch,
    )
    return changes_table.read()


def _get_affected_transitions(statuses_df: DataFrame, batch_id: int) -> DataFrame:
    """Return each week in the batch and the week after it, with their previous date and status."""
    area_window = Window.partitionBy("el_area").orderBy("observation_date")
    is_new = col(BATCH_ID_COLUMN) == batch_id
    transitions_df = statuses_df.select(
        "el_area",
        "observation_date",
        lag("observation_date").over(area_window).alias("previous_date"),
        lag("fill_status").over(area_window).alias("previous_status"),
        "fill_status",
        "fill_pct",
        (is_new | lag(is_new).over(area_window)).alias("is_affected"),
    )
    return transitions_df.filter("is_affected").drop("is_affected")

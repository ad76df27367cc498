"""The scheduled daily pipeline and the incremental trend refresh that follows a correction."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.functions.dates import DateRange
from tailrace.ingest.precipitation import Batch, load_range
from tailrace.ingest.reservoir import read_landed_pages, load_resources
from tailrace.models import precipitation
from tailrace.models.staging import stage_areas, stage_precipitation
from tailrace.operators.merge import apply_changes, diff_snapshots
from tailrace.plans.build import Checks, ModelBuildResult, build_models
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse

TRENDS_TABLE = "rpt_precipitation_trends"


@dataclass(frozen=True)
class RunResult:
    """A run's batch of readings and its model build results (empty if the batch failed)."""

    batch: Batch
    models: list[ModelBuildResult]


def run_daily(
    inputs: InputTables,
    warehouse: Warehouse,
    run_date: date,
    loaded_at: datetime,
    pages_since: date | None = None,
) -> RunResult:
    """Load the reservoir resources and yesterday's readings, then rebuild and check all models.

    A failed load aborts the run; failed checks are only reported. Every step is idempotent, so an
    interrupted run can safely be restarted.
    """
    load_resources(read_landed_pages(inputs, pages_since), warehouse)
    batch = load_range(inputs, warehouse, DateRange.day_before(run_date), loaded_at)
    build_results = (
        [] if batch.failed else build_models(warehouse, warehouse, Checks.REPORT)
    )
    return RunResult(batch, build_results)


def rebuild_trends(warehouse: Warehouse) -> None:
    """Recompute the precipitation trends from all raw readings and overwrite the mart."""
    weekly_df = _build_trend_inputs(warehouse.read("precipitation"))
    warehouse.mart(TRENDS_TABLE).overwrite(_build_trends(weekly_df, warehouse))


def refresh_trends(warehouse: Warehouse, reloaded_range: DateRange) -> DataFrame:
    """Incrementally update the stored trends after a date range is reloaded, and return the changes.

    Only the reloaded weeks are read from the daily table; the rest come from the existing mart.
    Window functions still run over all weeks, because a correction also affects later rolling
    averages, year-to-date totals and the next year's year-over-year comparison.
    """
    trends_table = warehouse.mart(TRENDS_TABLE)
    before = trends_table.read()
    affected_range = reloaded_range.whole_weeks()
    unaffected_weeks = before.filter(~affected_range.contains(col("week_start_date")))
    weekly_df = _build_trend_inputs(
        warehouse.raw("precipitation").read_days(affected_range)
    ).unionByName(unaffected_weeks.select(*precipitation.TREND_INPUT_COLUMNS))
    changes = warehouse.table(f"changes/{TRENDS_TABLE}/load={reloaded_range}")
    changes.overwrite(
        diff_snapshots(
            before, _build_trends(weekly_df, warehouse), precipitation.AREA_WEEK_KEY
        )
    )
    trends_table.rewrite(
        lambda target: apply_changes(
            target, changes.read(), precipitation.AREA_WEEK_KEY
        )
    )
    return changes.read()


def _build_trend_inputs(readings: DataFrame) -> DataFrame:
    weekly_df = precipitation.weekly_precipitation(stage_precipitation(readings))
    return weekly_df.select(*precipitation.TREND_INPUT_COLUMNS)


def _build_trends(weekly_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return precipitation.precipitation_trends(
        weekly_df, stage_areas(warehouse.read("areas_elspot"))
    )

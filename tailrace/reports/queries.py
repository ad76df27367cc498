"""Report queries computed directly from a directory of input tables.

Each query builds only the part of a mart that it needs. To serve reports from stored marts
instead, pass those marts to the page functions that these queries call.
"""

from dataclasses import replace
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tailrace import defaults
from tailrace.functions.dates import iso_week_columns
from tailrace.models import events
from tailrace.models import queries as models
from tailrace.models.areas import get_unique_area_names, with_area_name
from tailrace.models.precipitation import precipitation_trends, weekly_precipitation
from tailrace.models.reservoir import enriched_weeks, reservoir_trends
from tailrace.operators.merge import union_all
from tailrace.operators.ranking import first_per_group
from tailrace.plans.build import build_models
from tailrace.plans.lineage import read_stored_marts
from tailrace.reports import (
    changes,
    options,
    overview,
    precipitation,
    publish,
    reservoir,
)
from tailrace.reports.selection import ReportSelection
from tailrace.sources.inputs import InputTables
from tailrace.sources.scratch import materialize
from tailrace.sources.warehouse import Warehouse

ALL_AREAS_SELECTION = ReportSelection(
    from_year=defaults.REPORT_FROM_YEAR, to_year=defaults.REPORT_TO_YEAR
)
SINGLE_AREA_SELECTION = replace(
    ALL_AREAS_SELECTION, area_name=defaults.REPORT_AREA_NAME
)
UNFILTERED_SELECTION = ReportSelection()


def latest_reservoir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservoir fill level and status on the latest published date."""
    trends = models.rpt_reservoir_trends(spark, data_dir)
    projected = trends.select(*overview.LATEST_FILL_COLUMNS)
    return overview.latest_reservoir(
        _materialize_latest_per_area(projected, "observation_date")
    )


def latest_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's precipitation with prior-year and year-to-date values."""
    latest_year = iso_week_columns(F.max("observation_date"))["iso_year"]
    years = _select_trailing_years(
        _load_verified_readings(spark, data_dir).select(latest_year), count=2
    )
    trends = _load_precipitation_trends(spark, data_dir, years)
    projected = trends.select(*overview.LATEST_PRECIPITATION_COLUMNS)
    return overview.latest_precipitation(
        _materialize_latest_per_area(projected, "week_start_date")
    )


def area_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fill and precipitation per area, including areas with stale data."""
    return overview.build_status_board(
        models.rpt_reservoir_trends(spark, data_dir),
        models.rpt_precipitation_trends(spark, data_dir),
    )


def fill_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill levels for all areas over the last three ISO years."""
    return overview.recent_fill(models.named_reservoir_weeks(spark, data_dir))


def fill_with_precipitation(
    spark: SparkSession,
    data_dir: str,
    selection: ReportSelection = UNFILTERED_SELECTION,
) -> DataFrame:
    """Join fill levels with the same week's precipitation over the last three ISO years."""
    latest_year_df = models.reservoir_weeks(spark, data_dir).select(F.max("iso_year"))
    return overview.fill_with_precipitation(
        models.named_reservoir_weeks(spark, data_dir),
        _load_precipitation_weeks(
            spark,
            data_dir,
            _select_trailing_years(latest_year_df, overview.RECENT_YEARS),
        ),
        selection,
    )


def precipitation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and year-to-date precipitation for all areas and years, with series labels."""
    return overview.build_precipitation_series(
        models.rpt_precipitation_trends(spark, data_dir)
    )


def precip_cumulative_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date precipitation by ISO week for all areas and years."""
    return overview.build_cumulative_precipitation_series(
        models.rpt_precipitation_trends(spark, data_dir)
    )


def slice_area_years(
    spark: SparkSession,
    data_dir: str,
    selection: ReportSelection = SINGLE_AREA_SELECTION,
) -> DataFrame:
    """Return all reservoir trend columns, filtered to one area name and a year range."""
    areas = selection.of_areas(get_unique_area_names(models.stg_areas(spark, data_dir)))
    stats = models.stg_reservoir_stats(spark, data_dir).join(
        areas, "el_area", "left_semi"
    )
    weeks = enriched_weeks(stats, models.stg_reservoir_min_max_median(spark, data_dir))
    return selection.rows(reservoir_trends(weeks, areas))


def reservoir_timeline(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return fill level by date, with historical bands, rolling average, changes and status."""
    return reservoir.timeline(models.rpt_reservoir_trends(spark, data_dir), selection)


def reservoir_year_overlay(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return fill level by ISO week, with one series per year."""
    return reservoir.year_overlay(
        models.named_reservoir_weeks(spark, data_dir), selection
    )


def reservoir_kpis(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return the minimum, maximum and mean fill level per area name."""
    return reservoir.key_figures(
        models.named_reservoir_weeks(spark, data_dir), selection
    )


def precipitation_timeline(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return weekly precipitation by date, with rolling average, prior-year value and daily max."""
    trends = _load_precipitation_trends(
        spark, data_dir, years=replace(selection, from_year=None)
    )
    return precipitation.timeline(trends, selection)


def precip_yoy_series(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return the year-over-year change in weekly precipitation, excluding nulls."""
    trends = _load_precipitation_trends(
        spark, data_dir, years=replace(selection, from_year=None)
    )
    return precipitation.year_over_year(trends, selection)


def precipitation_year_overlay(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return weekly and cumulative precipitation by ISO week, with one series per year."""
    trends = _load_precipitation_trends(spark, data_dir, years=selection)
    return precipitation.year_overlay(trends, selection)


def precipitation_kpis(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return total precipitation, weekly and daily maximums, and weekly means per area name."""
    # Only the selected years are aggregated. A placeholder row per area keeps areas that only
    # have readings in other years in the result.
    reporting_areas = (
        _load_verified_readings(spark, data_dir).select("el_area").distinct()
    )
    weeks = union_all(
        [_load_precipitation_weeks(spark, data_dir, years=selection), reporting_areas]
    )
    named_weeks = with_area_name(weeks, models.stg_areas(spark, data_dir))
    return precipitation.key_figures(named_weeks, selection)


def top_reservoir_changes(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return the 20 largest absolute weekly fill changes per area name."""
    fill_changes = events.build_fill_change_events(
        models.reservoir_weeks(spark, data_dir)
    )
    named_changes = with_area_name(fill_changes, models.stg_areas(spark, data_dir))
    return changes.top_fill_changes(named_changes, selection)


def top_precipitation_weeks(
    spark: SparkSession, data_dir: str, selection: ReportSelection = ALL_AREAS_SELECTION
) -> DataFrame:
    """Return the 20 wettest weeks per area name."""
    weeks = events.build_precipitation_events(
        _load_precipitation_weeks(spark, data_dir, years=selection)
    )
    named_weeks = with_area_name(weeks, models.stg_areas(spark, data_dir))
    return changes.top_precipitation_weeks(named_weeks, selection)


def yearly_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fill rises, fill falls and wettest weeks per area and year."""
    weekly_dfs = models.reservoir_weeks(
        spark, data_dir
    ), models.int_precipitation_weekly(spark, data_dir)
    return changes.get_top_events_per_year(events.build_change_events(*weekly_dfs))


def area_change_timeline(
    spark: SparkSession,
    data_dir: str,
    selection: ReportSelection = SINGLE_AREA_SELECTION,
) -> DataFrame:
    """Return fill level and its weekly change by date, for areas with the selected name."""
    series = changes.build_timeline(
        models.named_reservoir_weeks(spark, data_dir), selection
    )
    return series.drop("area_name").orderBy("observation_date", "el_area")


def area_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area filter options for the reservoir page."""
    return options.area_options(models.named_reservoir_weeks(spark, data_dir))


def year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year filter options for the reservoir page."""
    return options.year_options(models.reservoir_weeks(spark, data_dir))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year available on the reservoir page."""
    return options.year_range(models.reservoir_weeks(spark, data_dir))


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area, year and year range filter options for the report tables."""
    reports = {
        "rpt_reservoir_trends": models.named_reservoir_weeks(spark, data_dir),
        "rpt_precipitation_trends": models.rpt_precipitation_trends(spark, data_dir),
        "rpt_biggest_changes": models.rpt_biggest_changes(spark, data_dir),
    }
    return options.build_filter_options(
        reports, with_year_range=["rpt_reservoir_trends"]
    )


def extract_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area dimension extract for the report site."""
    return publish.AREAS.rows(models.dim_el_area(spark, data_dir))


def extract_reservoir_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservoir trends extract for the report site."""
    return publish.RESERVOIR_TRENDS.rows(models.rpt_reservoir_trends(spark, data_dir))


def extract_precipitation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation trends extract for the report site."""
    return publish.PRECIPITATION_TRENDS.rows(
        models.rpt_precipitation_trends(spark, data_dir)
    )


def extract_biggest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table extract for the report site."""
    return publish.BIGGEST_CHANGES.rows(models.rpt_biggest_changes(spark, data_dir))


def refresh_report_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, write the four extracts, and return the size and date range of each."""
    warehouse = _build_warehouse(spark, data_dir)
    return publish.write_extracts(read_stored_marts(warehouse), warehouse)


def publish_report_pages(
    spark: SparkSession,
    data_dir: str,
    selection: ReportSelection = UNFILTERED_SELECTION,
) -> DataFrame:
    """Build the marts, write the 25 datasets for the four pages, and return the size of each."""
    warehouse = _build_warehouse(spark, data_dir)
    return publish.write_pages(
        read_stored_marts(warehouse), warehouse, selection, stored=True
    )


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    build_models(inputs, warehouse)
    return warehouse


def _load_verified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_precipitation(spark, data_dir).filter("is_verified")


def _select_trailing_years(latest_year_df: DataFrame, count: int) -> ReportSelection:
    """Return a selection covering the last ``count`` ISO years.

    The latest year is collected to the driver first to enable predicate pushdown.
    """
    (year,) = latest_year_df.first()
    return ReportSelection(
        from_year=min(max((year or 0) - count + 1, MINYEAR), MAXYEAR)
    )


def _load_precipitation_weeks(
    spark: SparkSession, data_dir: str, years: ReportSelection
) -> DataFrame:
    readings = models.stg_precipitation(spark, data_dir)
    return weekly_precipitation(readings.filter(years.has_day("observation_date")))


def _load_precipitation_trends(
    spark: SparkSession, data_dir: str, years: ReportSelection
) -> DataFrame:
    """Compute trends from readings in ``years``. Lookback windows are truncated to that range."""
    weeks = _load_precipitation_weeks(spark, data_dir, years)
    return precipitation_trends(weeks, models.stg_areas(spark, data_dir))


def _materialize_latest_per_area(trends: DataFrame, date_column: str) -> DataFrame:
    """Materialize the latest row per area so that the trends are computed only once."""
    return materialize(first_per_group(trends, ["el_area"], [desc(date_column)]))

"""Compute each model and intermediate step directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.functions.dates import iso_week_columns
from tailrace.models import areas, events, precipitation, reservoir, staging
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse


def stg_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price areas with their codes and names."""
    return staging.stage_areas(InputTables(spark, data_dir).read("areas_elspot"))


def stg_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null daily readings with an ``is_verified`` flag."""
    return staging.stage_precipitation(
        InputTables(spark, data_dir).read("precipitation")
    )


def stg_reservoir_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly reservoir rows for price areas, with typed keys and fill in percent."""
    return staging.stage_reservoir_stats(
        InputTables(spark, data_dir).read("reservoir_stats")
    )


def stg_reservoir_min_max_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's seasonal bands for price areas, in percent."""
    return staging.stage_bands(
        InputTables(spark, data_dir).read("reservoir_min_max_median")
    )


def int_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of station id, name and area in the readings."""
    return areas.stations(stg_precipitation(spark, data_dir))


def dim_el_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price area with its name and number of reporting stations."""
    return areas.area_dimension(
        stg_areas(spark, data_dir), stg_precipitation(spark, data_dir)
    )


def iso_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily readings with ISO year and week, the join keys for the weekly tables."""
    return stg_precipitation(spark, data_dir).withColumns(
        iso_week_columns("observation_date")
    )


def station_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verified readings by station and ISO week."""
    return precipitation.aggregate_station_weeks(stg_precipitation(spark, data_dir))


def int_precipitation_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly precipitation per area, weighting all reporting stations equally."""
    return precipitation.weekly_precipitation(stg_precipitation(spark, data_dir))


def precipitation_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's weekly total with the same week of the previous year."""
    return precipitation.with_year_over_year(_load_weekly_totals(spark, data_dir))


def ytd_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's running total within the ISO year."""
    return precipitation.with_year_to_date(_load_weekly_totals(spark, data_dir))


def precip_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of each area's weekly total over its last 12 reported weeks."""
    return precipitation.with_moving_average(_load_weekly_totals(spark, data_dir))


def rpt_precipitation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly area precipitation with year-over-year, year-to-date and moving average."""
    weeks = int_precipitation_weekly(spark, data_dir)
    return precipitation.precipitation_trends(weeks, stg_areas(spark, data_dir))


def reservoir_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservoir fact rows before any join, for queries that need no seasonal band."""
    return reservoir.get_dated_weeks(stg_reservoir_stats(spark, data_dir))


def named_reservoir_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated reservoir weeks with area names."""
    return areas.with_area_name(
        reservoir_weeks(spark, data_dir), stg_areas(spark, data_dir)
    )


def join_seasonal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly fill to the seasonal bands on area and week number."""
    bands = stg_reservoir_min_max_median(spark, data_dir)
    return reservoir.with_seasonal_bands(_load_weekly_fill(spark, data_dir), bands)


def classify_fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each week's fill, using ``unknown`` if the fill or any band value is null."""
    return reservoir.with_fill_status(
        join_seasonal_bands(spark, data_dir), unknown="unknown"
    )


def reservoir_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's fill with the same week of the previous year."""
    return reservoir.with_last_year(_load_weekly_fill(spark, data_dir))


def ytd_fill_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's running minimum and maximum fill within the ISO year."""
    return reservoir.with_year_to_date(_load_weekly_fill(spark, data_dir))


def fill_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of each area's fill over its last 12 published weeks."""
    return reservoir.with_moving_average(_load_weekly_fill(spark, data_dir))


def int_reservoir_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated reservoir weeks with seasonal band, status and year-over-year columns."""
    return reservoir.enriched_weeks(
        stg_reservoir_stats(spark, data_dir),
        stg_reservoir_min_max_median(spark, data_dir),
    )


def fct_reservoir_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly reservoir fact, quarantining rows with a null date, ISO year or week."""
    warehouse = Warehouse.working_copy(InputTables(spark, data_dir))
    undated = reservoir.undated_weeks(stg_reservoir_stats(spark, data_dir))
    warehouse.quarantine("stg_reservoir_stats", "build").overwrite(undated)
    return reservoir.weekly_fact(int_reservoir_enriched(spark, data_dir))


def rpt_reservoir_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservoir fact with area names, year-to-date extremes and moving average."""
    fact = reservoir.weekly_fact(int_reservoir_enriched(spark, data_dir))
    return reservoir.reservoir_trends(fact, stg_areas(spark, data_dir))


def rpt_biggest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine weekly reservoir changes and weekly precipitation totals into one event table."""
    return events.named_change_events(
        reservoir_weeks(spark, data_dir),
        int_precipitation_weekly(spark, data_dir),
        stg_areas(spark, data_dir),
    )


def _load_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    weeks = int_precipitation_weekly(spark, data_dir)
    return weeks.select(*precipitation.AREA_WEEK_KEY, "weekly_precipitation_mm")


def _load_weekly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    weeks = reservoir_weeks(spark, data_dir)
    return weeks.select(
        "el_area", "observation_date", "iso_year", "iso_week", "fill_pct"
    )

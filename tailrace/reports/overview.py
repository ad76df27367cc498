"""Datasets for the overview page: the latest week, and fill and precipitation across areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, desc, lit

from tailrace.models.precipitation import AREA_WEEK_KEY
from tailrace.operators.ranking import first_per_group, filter_near_max
from tailrace.reports.selection import ReportSelection, year_label

RECENT_YEARS = 3

LATEST_FILL_COLUMNS = [
    "el_area",
    "area_name",
    "observation_date",
    "fill_pct",
    "fill_pct_prev_year",
    "fill_pct_yoy_change",
    "fill_status",
    "hist_median_fill_pct",
]
LATEST_PRECIPITATION_COLUMNS = [
    "el_area",
    "area_name",
    "week_start_date",
    "weekly_precipitation_mm",
    "precip_mm_prev_year",
    "precip_yoy_change_mm",
    "ytd_cumulative_precipitation_mm",
]


def latest_reservoir(reservoir: DataFrame) -> DataFrame:
    """Return fill levels on the table's latest date. Areas with no row that day are omitted."""
    latest = filter_near_max(reservoir, "observation_date")
    return latest.select(*LATEST_FILL_COLUMNS).orderBy("el_area")


def latest_precipitation(precipitation: DataFrame) -> DataFrame:
    """Return the rows with the latest ``week_start_date`` across all areas."""
    latest = filter_near_max(precipitation, "week_start_date")
    return latest.select(*LATEST_PRECIPITATION_COLUMNS).orderBy("el_area")


def build_status_board(reservoir: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Full outer join each area's latest fill record with its latest precipitation week."""
    fill_columns = [
        "observation_date",
        "fill_pct",
        "fill_status",
        "fill_pct_yoy_change",
    ]
    precip_columns = [
        "week_start_date",
        "weekly_precipitation_mm",
        "ytd_cumulative_precipitation_mm",
    ]
    fill_df = first_per_group(reservoir, ["el_area"], [desc("observation_date")]).alias(
        "fill"
    )
    precip_df = first_per_group(
        precipitation, ["el_area"], [desc("week_start_date")]
    ).alias("rain")
    area_name = coalesce("fill.area_name", "rain.area_name").alias("area_name")
    return fill_df.join(precip_df, "el_area", "full").select(
        "el_area", area_name, *fill_columns, *precip_columns
    )


def recent_fill(reservoir: DataFrame) -> DataFrame:
    """Return fill levels for all areas over the table's last three ISO years, sorted by date."""
    recent = _filter_recent_years(reservoir).select(
        "el_area", "observation_date", "area_name", "fill_pct"
    )
    return recent.orderBy("observation_date", "el_area")


def fill_with_precipitation(
    reservoir: DataFrame, precipitation: DataFrame, selection: ReportSelection
) -> DataFrame:
    """Inner join recent fill levels with precipitation totals on area and week."""
    totals = precipitation.select(*AREA_WEEK_KEY, "weekly_precipitation_mm")
    joined = _filter_recent_years(reservoir).join(totals, AREA_WEEK_KEY)
    return selection.series(
        joined,
        ["observation_date"],
        "observation_date",
        "fill_pct",
        "weekly_precipitation_mm",
    )


def build_precipitation_series(precipitation: DataFrame) -> DataFrame:
    """Return weekly and year-to-date totals for all areas by date, labelled by year and area."""
    weeks = _with_series_label(precipitation).orderBy("week_start_date", "el_area")
    return weeks.select(
        *AREA_WEEK_KEY,
        "week_start_date",
        "area_name",
        "weekly_precipitation_mm",
        "series_label",
        "ytd_cumulative_precipitation_mm",
    )


def build_cumulative_precipitation_series(precipitation: DataFrame) -> DataFrame:
    """Return year-to-date totals by ISO week, with one series per year and area."""
    weeks = _with_series_label(precipitation).orderBy("iso_year", "iso_week", "el_area")
    return weeks.select(
        "el_area", "iso_week", "series_label", "ytd_cumulative_precipitation_mm"
    )


def _filter_recent_years(reservoir: DataFrame) -> DataFrame:
    return filter_near_max(reservoir, "iso_year", within=RECENT_YEARS - 1)


def _with_series_label(precipitation: DataFrame) -> DataFrame:
    return precipitation.withColumn(
        "series_label", concat(year_label(), lit(" "), "area_name")
    )

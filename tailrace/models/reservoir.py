"""Compare weekly reservoir fill with its seasonal band, the previous year and its recent trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from tailrace.functions import exact
from tailrace.functions.conditions import all_not_null
from tailrace.models.areas import with_area_name
from tailrace.models.precipitation import MOVING_AVERAGE_WEEKS
from tailrace.models.staging import PERCENT_PLACES as PLACES
from tailrace.operators.series import (
    same_week_last_year_window,
    trailing_rows_window,
    year_to_date_window,
)
from tailrace.operators.spreading import repartition_by_keys

# Maximum deviation from the seasonal median, in percentage points, that is classified as normal.
NORMAL_MARGIN = 10.0

BAND_COLUMNS = ["hist_min_fill_pct", "hist_max_fill_pct", "hist_median_fill_pct"]
_CALENDAR_COLUMNS = ["observation_date", "iso_year", "iso_week"]
_MEASURE_COLUMNS = ["fill_pct", "fill_twh", "capacity_twh", "fill_pct_change"]
_YEAR_OVER_YEAR_COLUMNS = ["fill_pct_prev_year", "fill_pct_yoy_change"]


def get_dated_weeks(stats: DataFrame) -> DataFrame:
    """Return staged rows with a date, ISO year and ISO week (at most one per area and date)."""
    return stats.filter(all_not_null(_CALENDAR_COLUMNS))


def undated_weeks(stats: DataFrame) -> DataFrame:
    """Return staged rows with a null date, ISO year or ISO week, which no model can use."""
    return stats.filter(~all_not_null(_CALENDAR_COLUMNS))


def with_seasonal_bands(weeks: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the seasonal band for the area and week number, and the deviation from its median.

    Bands are collected into one row per area before the join, so input that is already partitioned
    by area is not shuffled again.
    """
    hist_bands = bands.withColumnsRenamed(
        {name.removeprefix("hist_"): name for name in BAND_COLUMNS}
    )
    vs_median = exact.exact_difference("fill_pct", "hist_median_fill_pct", PLACES)
    bands_by_area = (
        hist_bands.filter(col("iso_week").isNotNull())
        .groupBy("el_area", "iso_week")
        .agg(collect_list(struct(*BAND_COLUMNS)).alias("bands"))
        .groupBy("el_area")
        .agg(
            map_from_entries(collect_list(struct("iso_week", "bands"))).alias("_season")
        )
    )
    return (
        weeks.join(bands_by_area, "el_area", "left")
        .select(*weeks.columns, inline_outer(try_element_at("_season", "iso_week")))
        .withColumn("fill_pct_vs_median", vs_median)
    )


def with_fill_status(
    weeks_with_bands: DataFrame,
    margin: float = NORMAL_MARGIN,
    unknown: str | None = None,
) -> DataFrame:
    """Classify each fill against its seasonal band, from ``historic_low`` to ``historic_high``.

    The first matching rule applies. A null fill or band matches no rule and falls through to
    ``historic_high``, as in the published marts, unless an ``unknown`` label is given.
    """
    fill = col("fill_pct")
    vs_median = col("fill_pct_vs_median")
    status = (
        when(fill <= col("hist_min_fill_pct"), "historic_low")
        .when(vs_median < -margin, "below_normal")
        .when(vs_median <= margin, "normal")
        .when(fill < col("hist_max_fill_pct"), "above_normal")
        .otherwise("historic_high")
    )
    if unknown is not None:
        status = when(all_not_null(["fill_pct", *BAND_COLUMNS]), status).otherwise(
            unknown
        )
    return weeks_with_bands.withColumn("fill_status", status)


def with_last_year(weeks: DataFrame) -> DataFrame:
    """Add the previous year's fill for the same week, and the year-over-year change.

    If that week was published twice, the later observation is used.
    """
    prev_year = max_by("fill_pct", "observation_date").over(
        same_week_last_year_window("el_area")
    )
    return weeks.withColumn("fill_pct_prev_year", prev_year).withColumn(
        "fill_pct_yoy_change",
        exact.exact_difference("fill_pct", "fill_pct_prev_year", PLACES),
    )


def with_moving_average(weeks: DataFrame) -> DataFrame:
    window = trailing_rows_window(
        MOVING_AVERAGE_WEEKS, ["el_area"], ["observation_date"]
    )
    return weeks.withColumn(
        "fill_pct_12w_avg", exact.mean("fill_pct", PLACES, over=window)
    )


def with_year_to_date(weeks: DataFrame) -> DataFrame:
    ytd_window = year_to_date_window("el_area", then_by=["observation_date"])
    return weeks.withColumns(
        {
            "ytd_min_fill_pct": F.min("fill_pct").over(ytd_window),
            "ytd_max_fill_pct": F.max("fill_pct").over(ytd_window),
        }
    )


def enriched_weeks(stats: DataFrame, bands: DataFrame) -> DataFrame:
    """Enrich the dated staged rows with seasonal band, fill status and year-over-year columns."""
    # Repartition by area once; the join, this window and the trend windows all reuse the shuffle.
    dated = repartition_by_keys(get_dated_weeks(stats), "el_area", beside=[bands])
    weeks_with_bands = with_seasonal_bands(
        dated, repartition_by_keys(bands, "el_area", beside=[stats])
    )
    weeks = with_last_year(with_fill_status(weeks_with_bands))
    return weeks.select(
        *stats.columns,
        *BAND_COLUMNS,
        *_YEAR_OVER_YEAR_COLUMNS,
        "fill_pct_vs_median",
        "fill_status",
    )


def weekly_fact(enriched: DataFrame) -> DataFrame:
    """Select the published fact table columns from the enriched weeks."""
    return enriched.select(
        "el_area",
        *_CALENDAR_COLUMNS,
        *_MEASURE_COLUMNS,
        *BAND_COLUMNS,
        "fill_pct_vs_median",
        "fill_status",
        *_YEAR_OVER_YEAR_COLUMNS,
    )


def reservoir_trends(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Add area names, year-to-date extremes and the moving average to the fact table."""
    # Both windows share one shuffle, which Spark skips if the fact is already partitioned this way.
    trends = with_year_to_date(
        with_moving_average(repartition_by_keys(fact, "el_area"))
    ).select(
        "el_area",
        "iso_year",
        "iso_week",
        "observation_date",
        *_MEASURE_COLUMNS,
        "fill_status",
        *BAND_COLUMNS,
        "fill_pct_vs_median",
        *_YEAR_OVER_YEAR_COLUMNS,
        "ytd_min_fill_pct",
        "ytd_max_fill_pct",
        "fill_pct_12w_avg",
    )
    return with_area_name(trends, areas)

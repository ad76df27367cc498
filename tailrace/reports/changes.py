"""Datasets for the biggest changes page: event rankings and the fill change timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tailrace.models.events import FILL_CHANGE_EVENT, PRECIPITATION_PEAK_EVENT
from tailrace.operators.ranking import top_n_per_group
from tailrace.reports.selection import ReportSelection, year_label

TOP_PER_AREA = 20
TOP_PER_YEAR = 5

# Norwegian for "Week", as the site is in Norwegian.
WEEK_LABEL_PREFIX = "Uke "


def top_fill_changes(
    events: DataFrame, selection: ReportSelection, limit: int = TOP_PER_AREA
) -> DataFrame:
    """Return the largest absolute weekly fill changes per area name."""
    changes = selection.rows(events).filter(col("change_type") == FILL_CHANGE_EVENT)
    return _rank_events(
        changes, F.abs("fill_pct_change"), limit, "fill_pct_change", "fill_pct"
    )


def top_precipitation_weeks(
    events: DataFrame, selection: ReportSelection, limit: int = TOP_PER_AREA
) -> DataFrame:
    """Return the wettest weeks per area name."""
    weeks = selection.rows(events).filter(
        col("change_type") == PRECIPITATION_PEAK_EVENT
    )
    return _rank_events(
        weeks, col("weekly_precipitation_mm"), limit, "weekly_precipitation_mm"
    )


def get_top_events_per_year(events: DataFrame, limit: int = TOP_PER_YEAR) -> DataFrame:
    """Return the largest fill rises, largest fill falls and wettest weeks per area and year."""
    change = col("fill_pct_change")
    amount = col("amount")
    category = (
        when(col("change_type") == PRECIPITATION_PEAK_EVENT, "wettest")
        .when(change > 0, "rise")
        .when(change < 0, "fall")
    )
    candidates = events.withColumns(
        {"category": category, "amount": coalesce(change, "weekly_precipitation_mm")}
    ).filter(col("category").isNotNull())
    magnitude = when(col("category") == "fall", -amount).otherwise(amount)
    group_keys = ["el_area", "iso_year", "category"]
    ranked = top_n_per_group(
        candidates, group_keys, [magnitude.desc(), "observation_date"], limit
    )
    return ranked.select(*group_keys, "rank", "iso_week", "observation_date", "amount")


def build_timeline(reservoir: DataFrame, selection: ReportSelection) -> DataFrame:
    """Return fill level and its weekly change by date, including rows with a null change."""
    return selection.series(
        reservoir,
        ["observation_date"],
        "observation_date",
        "fill_pct",
        "fill_pct_change",
    )


def _rank_events(
    events: DataFrame, magnitude: Column, limit: int, *measures: str
) -> DataFrame:
    """Rank events per area name, breaking ties by date and then area code for determinism."""
    order_by = [magnitude.desc(), "observation_date", "el_area"]
    return top_n_per_group(events, ["area_name"], order_by, limit).select(
        "area_name",
        "rank",
        "el_area",
        year_label(),
        "observation_date",
        concat(lit(WEEK_LABEL_PREFIX), col("iso_week").cast("string")).alias(
            "week_label"
        ),
        *measures,
    )

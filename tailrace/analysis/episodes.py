"""Detect consecutive periods of low reservoir fill, dry days and rainy days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    unix_date,
    when,
)

from tailrace.operators.day_runs import (
    day_block,
    aggregate_day_bitmask,
    find_consecutive_day_runs,
)
from tailrace.operators.series import with_run_id

LOW_STATUSES = ("historic_low", "below_normal")

# Weekly data is sometimes published a few days off schedule; a longer gap means a missing week.
MAX_DAYS_BETWEEN_WEEKS = 10


def low_fill_episodes(reservoir_fact: DataFrame) -> DataFrame:
    """Return each area's periods of below-normal fill, with their duration and minimum fill."""
    area_window = Window.partitionBy("el_area").orderBy("observation_date")
    day = col("observation_date")
    is_low = col("fill_status").isin(*LOW_STATUSES)
    previous_low_day = lag(when(is_low, day)).over(area_window)
    continues_episode = datediff(day, previous_low_day) <= MAX_DAYS_BETWEEN_WEEKS
    return (
        with_run_id(reservoir_fact, area_window, continues_episode, into="episode")
        .filter(is_low)
        .groupBy("el_area", "episode")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").alias("weeks"),
            count_if(col("fill_status") == "historic_low").alias("historic_low_weeks"),
            F.min("fill_pct").alias("min_fill_pct"),
            F.min("fill_pct_vs_median").alias("worst_vs_median"),
        )
        .drop("episode")
    )


def find_longest_spells(readings: DataFrame) -> DataFrame:
    """Return each station's longest dry spell and longest rainy spell. Ties go to the earliest.

    A day is rainy if any verified reading is above zero. A day with no verified reading ends a
    spell.
    """
    date_col = "observation_date"
    block_masks = (
        readings.filter("is_verified")
        .groupBy("station_id", day_block(date_col))
        .agg(
            aggregate_day_bitmask(date_col).alias("measured"),
            aggregate_day_bitmask(date_col, where=col("precipitation_mm") > 0).alias(
                "rainy"
            ),
        )
    )
    masks = block_masks.withColumn(
        "dry", col("measured").bitwiseXOR(col("rainy"))
    ).unpivot(["station_id", "block"], ["dry", "rainy"], "kind", "mask")
    group_cols = ["station_id", "kind"]
    spell_days = datediff("last_day", "first_day") + 1
    sort_key = spell_days.cast("bigint") * 2**32 - unix_date("first_day")
    return (
        find_consecutive_day_runs(masks, group_cols)
        .groupBy(*group_cols)
        .agg(
            max_by("first_day", sort_key).alias("start_date"),
            max_by("last_day", sort_key).alias("end_date"),
            F.max(spell_days).alias("days"),
        )
    )

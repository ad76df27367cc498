"""Separate station fixed effects from area-wide weekly precipitation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from tailrace.functions.dates import DAYS_IN_WEEK, iso_week_start
from tailrace.operators.fixed_effects import estimate_member_effects


def estimate_wetness_effects(station_weeks: DataFrame) -> DataFrame:
    """Estimate each station's offset from its area's precipitation, in millimetres per week.

    Simple means are biased because stations were active in different years and seasons. Only
    complete weeks with seven readings are used.
    """
    panel_df = station_weeks.filter(col("days_with_data") == DAYS_IN_WEEK).select(
        col("el_area").alias("group"),
        col("station_id").alias("member"),
        unix_date(iso_week_start("week_start_date")).alias("period"),
        col("weekly_precipitation_mm").alias("value"),
    )
    effects_df = estimate_member_effects(panel_df).select(
        "group", "member", "cells", "mean", "effect"
    )
    return effects_df.toDF(
        "el_area", "station_id", "weeks", "mean_weekly_mm", "effect_mm"
    )

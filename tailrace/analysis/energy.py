"""Total stored energy, and lagged correlation between precipitation and reservoir fill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    max_by,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from tailrace.functions import exact
from tailrace.functions.conditions import all_not_null
from tailrace.models.precipitation import AREA_WEEK_KEY, with_lagged_totals
from tailrace.models.staging import ENERGY_PLACES, PERCENT_PLACES
from tailrace.operators.series import same_week_last_year_window

MAX_LAG_WEEKS = 4


def compute_weekly_stored_energy(reservoir_weeks: DataFrame) -> DataFrame:
    """Sum stored energy and capacity across areas per week, and derive the fill percentage.

    Duplicate area-weeks are deduplicated by keeping the row with the latest observation date.
    """
    energy_cols = ["fill_twh", "capacity_twh"]
    fill_pct = exact.ratio_to_percent(*energy_cols, ENERGY_PLACES, to=PERCENT_PLACES)
    return (
        reservoir_weeks.filter(all_not_null(energy_cols))
        .groupBy(*AREA_WEEK_KEY)
        .agg(*(max_by(name, "observation_date").alias(name) for name in energy_cols))
        .groupBy("iso_year", "iso_week")
        .agg(
            count("*").alias("area_count"),
            *(exact.total(name, ENERGY_PLACES).alias(name) for name in energy_cols),
        )
        .withColumn("fill_pct", fill_pct)
        .withColumn(
            "fill_pct_prev_year", F.max("fill_pct").over(same_week_last_year_window())
        )
    )


def compute_lag_correlations(
    reservoir_weeks: DataFrame,
    precipitation_weeks: DataFrame,
    max_lag: int = MAX_LAG_WEEKS,
) -> DataFrame:
    """Correlate the weekly change in fill with lagged precipitation, per area and lag.

    The correlation is null if either series is constant.
    """
    change = col("fill_pct_change")
    rain = col("rain")
    lags = {f"rain_{lag}": lag for lag in range(max_lag + 1)}
    lagged = with_lagged_totals(reservoir_weeks, precipitation_weeks, lags)
    # ``corr`` raises on a constant series, and floating-point error can mask zero variance.
    pearson = try_divide(covar_pop(change, rain), stddev_pop(change) * stddev_pop(rain))
    return (
        lagged.select(
            "el_area", change, posexplode(array(*lags)).alias("lag_weeks", "rain")
        )
        .filter(change.isNotNull() & rain.isNotNull())
        .groupBy("el_area", "lag_weeks")
        .agg(
            count("*").alias("pairs"),
            when(_has_variance(change) & _has_variance(rain), pearson).alias(
                "correlation"
            ),
        )
    )


def _has_variance(column: Column) -> Column:
    return F.min(column) < F.max(column)

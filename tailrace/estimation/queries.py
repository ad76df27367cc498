"""Entry points that run the approximate aggregations and models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tailrace import defaults
from tailrace.estimation import coverage, fill, imputation, regimes, suspects, wetness
from tailrace.models import queries as models
from tailrace.sources.inputs import InputTables


def approx_daily_precipitation_quantiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate wet-day precipitation quantiles per area and calendar month."""
    return coverage.estimate_wet_day_quantiles(
        models.stg_precipitation(spark, data_dir)
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting station and station-day counts per area and year, per year and overall."""
    return coverage.estimate_network_coverage(models.stg_precipitation(spark, data_dir))


def station_wetness_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station fixed effects, which bias the area mean as stations open and close."""
    return wetness.estimate_wetness_effects(models.station_weekly(spark, data_dir))


def impute_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute station-days without a verified value, plus held-out days for evaluation."""
    return imputation.impute_readings(
        InputTables(spark, data_dir).read("precipitation")
    )


def flag_suspect_readings(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Score how likely each recent reading is to be suspect, based on historical quality codes."""
    return suspects.score_readings(
        InputTables(spark, data_dir).read("precipitation"), cutoff
    )


def fit_fill_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's fill change, in percentage points, per millimetre of precipitation."""
    return fill.fit_fill_regression(
        models.reservoir_weeks(spark, data_dir),
        models.int_precipitation_weekly(spark, data_dir),
    )


def forecast_reservoir_fill(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each area's reservoir fill one week ahead."""
    return fill.forecast_fill(
        models.reservoir_weeks(spark, data_dir),
        models.stg_reservoir_min_max_median(spark, data_dir),
        models.int_precipitation_weekly(spark, data_dir),
        cutoff,
    )


def cluster_reservoir_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster price areas by their seasonal fill profile."""
    return regimes.cluster_regimes(models.reservoir_weeks(spark, data_dir))

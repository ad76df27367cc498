"""Query entry points that run the exact analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.analysis import energy, episodes, seasons
from tailrace.models import queries as models


def rebuild_seasonal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute seasonal fill bands from stored history and compare with the source medians."""
    return seasons.compute_fill_bands(models.join_seasonal_bands(spark, data_dir))


def precipitation_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's weekly precipitation with its own seasonal band."""
    return seasons.join_precipitation_bands(models.station_weekly(spark, data_dir))


def filling_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring low, subsequent peak and rise in reservoir fill per area and year."""
    return seasons.filling_seasons(models.reservoir_weeks(spark, data_dir))


def low_fill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each area's reservoir fill stayed below normal."""
    return episodes.low_fill_episodes(models.int_reservoir_enriched(spark, data_dir))


def station_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's longest dry spell and longest rainy spell."""
    return episodes.find_longest_spells(models.stg_precipitation(spark, data_dir))


def total_stored_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored energy and capacity-weighted fill across price areas, with prior-year fill."""
    return energy.compute_weekly_stored_energy(models.reservoir_weeks(spark, data_dir))


def rain_fill_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between precipitation and fill change, per area and lag in weeks."""
    return energy.compute_lag_correlations(
        models.reservoir_weeks(spark, data_dir),
        models.int_precipitation_weekly(spark, data_dir),
    )

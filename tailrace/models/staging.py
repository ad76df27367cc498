"""Staging models: rename raw columns to English, cast keys and convert fill to percent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index, trim

from tailrace.functions import exact
from tailrace.functions.dates import parse_strict_date

# Decimal places for published values.
PERCENT_PLACES = 2
ENERGY_PLACES = 3
MILLIMETRE_PLACES = 1

VERIFIED_QUALITY_CODE = 0

# The reservoir service also reports watercourse and national rows, which reuse the area numbers.
PRICE_AREA_TYPE = "EL"


def stage_areas(areas: DataFrame) -> DataFrame:
    """Return each area with its code and name. The name is the description's first sentence."""
    return areas.select(
        _build_area_code(),
        col("omrnr").alias("area_number"),
        trim(substring_index("beskrivelse", ".", 1)).alias("area_name"),
        col("beskrivelse").alias("area_description"),
    )


def stage_precipitation(precipitation: DataFrame) -> DataFrame:
    """Return non-null readings. ``is_verified`` is null until the source assigns a quality code."""
    return precipitation.filter(col("precipitation_mm").isNotNull()).select(
        "station_id",
        "el_area",
        "station_name",
        col("reference_time").alias("observation_date"),
        "precipitation_mm",
        "quality_code",
        (col("quality_code") == VERIFIED_QUALITY_CODE).alias("is_verified"),
        "ingested_at",
    )


def stage_reservoir_stats(stats: DataFrame) -> DataFrame:
    """Return weekly price area rows. ISO weeks and changes come from the source, not recomputed."""
    return _filter_price_areas(stats).select(
        _build_area_code(),
        col("omrnr").alias("area_number"),
        parse_strict_date(col("dato_id")).alias("observation_date"),
        col("iso_aar").try_cast("int").alias("iso_year"),
        col("iso_uke").try_cast("int").alias("iso_week"),
        *_to_percent_columns(
            fill_pct="fyllingsgrad",
            fill_pct_prev_week="fyllingsgrad_forrige_uke",
            fill_pct_change="endring_fyllingsgrad",
        ),
        exact.round_exact("kapasitet_t_wh", ENERGY_PLACES).alias("capacity_twh"),
        exact.round_exact("fylling_t_wh", ENERGY_PLACES).alias("fill_twh"),
    )


def stage_bands(bands: DataFrame) -> DataFrame:
    """Return the source's minimum, maximum and median fill per price area and week number."""
    return _filter_price_areas(bands).select(
        _build_area_code(),
        col("iso_uke").try_cast("int").alias("iso_week"),
        *_to_percent_columns(
            min_fill_pct="min_fyllingsgrad",
            max_fill_pct="max_fyllingsgrad",
            median_fill_pct="median_fyllings_grad",
        ),
    )


def _filter_price_areas(df: DataFrame) -> DataFrame:
    return df.filter(col("omr_type") == PRICE_AREA_TYPE)


def _build_area_code() -> Column:
    return concat(lit("NO"), col("omrnr").cast("string")).alias("el_area")


def _to_percent_columns(**fraction_columns: str) -> list[Column]:
    return [
        exact.to_percent(source, PERCENT_PLACES).alias(name)
        for name, source in fraction_columns.items()
    ]

"""The station list and the area dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct


def stations(readings: DataFrame) -> DataFrame:
    """Return the distinct combinations of station id, name and area in the staged readings.

    A renamed or moved station appears more than once, which the uniqueness check then reports.
    """
    return readings.select("station_id", "station_name", "el_area").distinct()


def area_dimension(areas: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the staged areas with their station counts, including unverified readings."""
    station_counts = (
        stations(readings)
        .groupBy("el_area")
        .agg(count_distinct("station_id").alias("weather_station_count"))
    )
    return areas.join(station_counts, "el_area", "left").fillna(
        {"weather_station_count": 0}
    )


def get_unique_area_names(areas: DataFrame) -> DataFrame:
    """Deduplicate to one name per area, keeping the minimum, so that joins never fan out."""
    return areas.groupBy("el_area").agg(F.min("area_name").alias("area_name"))


def with_area_name(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``area_name`` (null if unknown) after ``el_area``, from the staged areas or dimension."""
    other_columns = [column for column in df.columns if column != "el_area"]
    return df.join(get_unique_area_names(areas), "el_area", "left").select(
        "el_area", "area_name", *other_columns
    )

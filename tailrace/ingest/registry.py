"""Filters and lookups on the station registry, which lists the stations to load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.ingest.price_areas import (
    UNKNOWN_AREA,
    parse_area_codes,
    validate_area_codes,
)

UNKNOWN_STATION = "Unknown"


class EmptyStationSelectionError(ValueError):
    """Raised when the selected areas are valid but have no stations in the registry."""


def filter_stations_by_area(registry: DataFrame, areas: str | None) -> DataFrame:
    """Return the stations in a comma-separated list of areas, or all stations for ``None``.

    Raises ``ValueError`` if a code is neither one of the five price areas nor in the registry.
    """
    if areas is None:
        return registry
    codes = parse_area_codes(areas)
    stations = registry.filter(col("el_area").isin(codes))
    matched_areas = [
        row.el_area for row in stations.select("el_area").distinct().collect()
    ]
    validate_area_codes(codes, matched_areas)
    if not matched_areas:
        raise EmptyStationSelectionError(
            f"The registry has no station in {', '.join(codes)}"
        )
    return stations


def with_station_details(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up ``station_name`` and ``el_area``. Unregistered stations get placeholder values."""
    placeholders = {"station_name": UNKNOWN_STATION, "el_area": UNKNOWN_AREA}
    return (
        df.drop(*placeholders).join(registry, "station_id", "left").fillna(placeholders)
    )

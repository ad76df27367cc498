"""Ingest the weather service's station catalog, with each station's location and active status."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, posexplode

from tailrace.ingest.price_areas import (
    UNKNOWN_AREA,
    county_to_area,
    parse_area_codes,
    validate_area_codes,
)
from tailrace.ingest.responses import decode_responses, get_latest_attempts
from tailrace.operators.ranking import with_row_number
from tailrace.sources.scratch import materialize
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BODY_SCHEMA = """
    data array<struct<
        id string not null, name string, county string, municipality string,
        validFrom string, validTo string
    >>,
    error struct<reason string, message string>
"""

# A station is active if its ``validTo`` is null or lexicographically greater than this string.
ACTIVE_AFTER = "2024-01-01"

ALL_AREAS = "ALL"
LISTING_COLUMNS = ["id", "name", "county", "municipality", "el_area", "is_active"]
CATALOG_POSITION_COLUMNS = ["page_number", "place"]

FAILED_PAGES_TABLE = "stations/failed_pages"


@dataclass(frozen=True)
class Catalog:
    entries: DataFrame
    failed_pages: DataFrame
    failed: bool


def read_catalog(responses: DataFrame, active_after: str = ACTIVE_AFTER) -> Catalog:
    """Parse catalog entries from the latest attempt for each page.

    If any of those pages failed, no entries are returned, because stations missing from a partial
    list would appear to have closed.
    """
    pages = materialize(
        decode_responses(get_latest_attempts(responses, ["page_number"]), BODY_SCHEMA)
    )
    failed_pages = pages.filter(col("reason").isNotNull()).drop("document")
    if failure_count := failed_pages.count():
        log.error(
            "%d pages of the station list failed; no stations are listed", failure_count
        )
        pages = pages.limit(0)
    entries = _explode_stations(pages).withColumns(
        {
            "el_area": county_to_area(col("county")),
            "is_active": col("validTo").isNull() | (col("validTo") > active_after),
        }
    )
    entries = entries.select(*LISTING_COLUMNS, *CATALOG_POSITION_COLUMNS)
    return Catalog(entries, failed_pages, failure_count > 0)


def filter_entries(
    entries: DataFrame, areas: str | None, active_only: bool
) -> DataFrame:
    """Filter entries by a comma-separated list of areas. ``None`` keeps all, including unmapped."""
    if areas is not None:
        area_codes = parse_area_codes(areas)
        validate_area_codes(area_codes)
        entries = entries.filter(col("el_area").isin(area_codes))
    return entries.filter("is_active") if active_only else entries


def rank_by_name(entries: DataFrame) -> DataFrame:
    """Add a ``position`` row number within each area, ordered by name."""
    return with_row_number(
        entries, ["el_area"], ["name", *CATALOG_POSITION_COLUMNS], into="position"
    )


def count_by_area(entries: DataFrame) -> DataFrame:
    """Count entries per area and append a total row, which is present even for empty input."""
    counts_df = entries.groupBy(
        coalesce("el_area", lit(UNKNOWN_AREA)).alias("el_area")
    ).count()
    total = coalesce(F.sum("count"), lit(0))
    return _format_count_rows(counts_df, col("el_area"), False, col("count")).union(
        _format_count_rows(counts_df, lit(ALL_AREAS), True, total)
    )


def count_county_spellings(responses: DataFrame) -> DataFrame:
    """Return each county spelling across all valid pages, with its mapped area and entry count."""
    counts_df = (
        _explode_stations(decode_responses(responses, BODY_SCHEMA))
        .groupBy("county")
        .count()
    )
    return counts_df.select(
        "county",
        county_to_area(col("county")).alias("el_area"),
        col("count").alias("entry_count"),
    )


def publish_listing(
    catalog: Catalog,
    warehouse: Warehouse,
    areas: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Write the selected stations, sorted by area and name, and their counts. Return the listing.

    If the catalog failed, write only its failed pages, keep the existing listing and return no rows.
    """
    selected_df = filter_entries(catalog.entries, areas, active_only).select(
        *LISTING_COLUMNS
    )
    warehouse.table(FAILED_PAGES_TABLE).overwrite(catalog.failed_pages)
    if catalog.failed:
        return selected_df
    listing_table = warehouse.table("stations/listing")
    listing_table.overwrite(
        selected_df.orderBy(asc_nulls_first("el_area"), "name", "id"), keep_order=True
    )
    warehouse.table("stations/counts").overwrite(count_by_area(listing_table.read()))
    return listing_table.read()


def _explode_stations(pages: DataFrame) -> DataFrame:
    return (
        pages.select(
            "page_number", posexplode("document.data").alias("place", "station")
        )
        .select(*CATALOG_POSITION_COLUMNS, "station.*")
        .fillna("", ["name", "county", "municipality"])
    )


def _format_count_rows(
    counts_df: DataFrame, area: Column, is_total: bool, count: Column
) -> DataFrame:
    return counts_df.select(
        area.alias("el_area"),
        lit(is_total).alias("is_total"),
        count.alias("station_count"),
    )

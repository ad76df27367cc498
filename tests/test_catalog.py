import pytest

from tailrace.ingest.catalog import (
    filter_entries,
    count_by_area,
    publish_listing,
    read_catalog,
)
from tests.builders import make_api_response, make_df
from tests.compare import bag

CATALOG_ENTRIES = [
    {"id": "open", "name": "b", "county": "Møre og Romsdal"},
    {
        "id": "just open",
        "county": "Troms og Oslo",
        "validTo": "2024-01-01T00:00:00.000Z",
    },
    {"id": "closed", "county": "Agder", "validTo": "2024-01-01"},
    {"id": "unmapped", "name": "z", "county": "Svalbard"},
]


def make_catalog_df(spark, *pages):
    return read_catalog(make_df(spark, "catalog_responses", pages))


def test_listing_sorts_active_stations_by_area_with_unmapped_first(spark, warehouse):
    listing_df = publish_listing(
        make_catalog_df(spark, make_api_response(CATALOG_ENTRIES, page_number=1)),
        warehouse,
    )
    assert listing_df.select("id", "name", "el_area").collect() == [
        ("unmapped", "z", None),
        ("just open", "", "NO1"),
        ("open", "b", "NO3"),
    ]
    counts = bag(warehouse.table("stations/counts").read(), "el_area", "station_count")
    assert set(counts) == {("??", 1), ("NO1", 1), ("NO3", 1), ("ALL", 3)}


def test_failed_page_fails_publish_and_preserves_previous_listing(spark, warehouse):
    valid_page = make_api_response(CATALOG_ENTRIES, page_number=1)
    publish_listing(make_catalog_df(spark, valid_page), warehouse)
    failed_catalog = make_catalog_df(
        spark,
        valid_page,
        make_api_response({"error": {"reason": "Not found"}}, page_number=2),
    )
    assert bag(count_by_area(publish_listing(failed_catalog, warehouse))) == {
        ("ALL", True, 0): 1
    }
    assert bag(failed_catalog.failed_pages, "page_number", "reason") == {
        (2, "Not found"): 1
    }
    assert warehouse.table("stations/listing").read().count() == 3


def test_filter_entries_rejects_unknown_area(spark):
    with pytest.raises(ValueError, match="SE1"):
        filter_entries(make_catalog_df(spark).entries, "no1,se1", active_only=True)

"""Check every report page dataset against hand-calculated results for a small synthetic input."""

from collections import Counter

from tailrace.plans.build import build_models
from tailrace.plans.lineage import read_stored_marts
from tailrace.reports.publish import write_pages
from tailrace.reports.selection import ReportSelection
from tests.builders import (
    make_reservoir_band,
    day,
    write_input_tables,
    listed_area,
    make_reading,
    make_reservoir_week,
)
from tests.compare import bag

Y21, Y23, Y24, WEEK_2 = map(
    day, ["2021-01-04", "2023-01-02", "2024-01-01", "2024-01-08"]
)
AREAS = [("East",), ("West",)]


def prefix_with_east_area(*rows):
    return [("NO1", "East", *row) for row in rows]


EXPECTED = {
    "overview/area_options": AREAS,
    "overview/latest_reservoir": prefix_with_east_area(
        (Y24, 45.1, 50, -4.9, "normal", 50)
    ),
    "overview/latest_precipitation": prefix_with_east_area((WEEK_2, 5, None, None, 10)),
    "overview/fill_with_precipitation": prefix_with_east_area(
        (Y23, 50, 0.5), (Y24, 45.1, 5)
    ),
    "overview/recent_fill": [
        ("NO1", Y23, "East", 50),
        ("NO2", Y23, "West", 70),
        ("NO1", Y24, "East", 45.1),
    ],
    "overview/weekly_precipitation": [
        ("NO1", 2023, 1, Y23, "East", 0.5, "2023 East", 0.5),
        ("NO1", 2024, 1, Y24, "East", 5, "2024 East", 5),
        ("NO2", 2024, 1, Y24, "West", 4, "2024 West", 4),
        ("NO1", 2024, 2, WEEK_2, "East", 5, "2024 East", 10),
    ],
    "overview/cumulative_precipitation": [
        ("NO1", 1, "2023 East", 0.5),
        ("NO1", 1, "2024 East", 5),
        ("NO2", 1, "2024 West", 4),
        ("NO1", 2, "2024 East", 10),
    ],
    "reservoir/area_options": AREAS,
    "reservoir/year_options": [("2024",), ("2023",), ("2021",)],
    "reservoir/year_range": [("2021", "2024")],
    "reservoir/timeline": prefix_with_east_area(
        (Y23, 50, 20, 80, 50, 45, None, 2, None, "normal"),
        (Y24, 45.1, 20, 80, 50, 45.03, 50, -2, -4.9, "normal"),
    ),
    "reservoir/year_overlay": prefix_with_east_area(
        (1, "2023", Y23, 50), (1, "2024", Y24, 45.1)
    ),
    "reservoir/key_figures": [("East", 45.1, 50, 47.6, Y23, Y24)],
    "precipitation/area_options": AREAS,
    "precipitation/year_options": [("2024",), ("2023",)],
    "precipitation/timeline": prefix_with_east_area(
        (Y23, 0.5, 0.5, None, None, 0.5, 1),
        (Y24, 5, 2.8, 0.5, 4.5, 3, 2),
        (WEEK_2, 5, 3.5, None, None, 5, 1),
    ),
    "precipitation/year_over_year": prefix_with_east_area((Y24, 4.5)),
    "precipitation/weekly_overlay": prefix_with_east_area(
        (1, "2023", 0.5), (1, "2024", 5), (2, "2024", 5)
    ),
    "precipitation/cumulative_overlay": prefix_with_east_area(
        (1, "2023", 0.5), (1, "2024", 5), (2, "2024", 10)
    ),
    "precipitation/key_figures": [("East", 11, 5, 3.5, 5, 1.3)],
    "changes/area_options": AREAS,
    "changes/year_options": [("2024",), ("2023",)],
    "changes/top_fill_changes": [
        ("East", 1, "NO1", "2023", Y23, "Uke 1", 2, 50),
        ("East", 2, "NO1", "2024", Y24, "Uke 1", -2, 45.1),
    ],
    "changes/top_precipitation_weeks": [
        ("East", 1, "NO1", "2024", Y24, "Uke 1", 5),
        ("East", 2, "NO1", "2024", WEEK_2, "Uke 2", 5),
        ("East", 3, "NO1", "2023", Y23, "Uke 1", 0.5),
    ],
    "changes/timeline": prefix_with_east_area((Y23, 50, 2), (Y24, 45.1, -2)),
}


def test_page_datasets_match_expected_values(inputs, warehouse):
    daily_precipitation = [(Y23, 0.5), (Y24, 2.0), ("2024-01-02", 3.0), (WEEK_2, 5.0)]
    weeks = [
        (Y21, 0.4, 1, None),
        (Y23, 0.5, 1, 0.02),
        (Y24, 0.451, 1, -0.02),
        (Y23, 0.7, 2, 0.05),
    ]
    write_input_tables(
        inputs,
        areas_elspot=[listed_area(1, "East."), listed_area(2, "West.")],
        precipitation=[make_reading("A", *row) for row in daily_precipitation]
        + [make_reading("B", Y24, 4, el_area="NO2")],
        reservoir_stats=[
            make_reservoir_week(*week, endring_fyllingsgrad=fill_change)
            for *week, fill_change in weeks
        ],
        reservoir_min_max_median=[make_reservoir_band(1, 0.2, 0.5, 0.8)],
    )
    build_models(inputs, warehouse)
    manifest_df = write_pages(
        read_stored_marts(warehouse), warehouse, ReportSelection("East", 2023, 2024)
    )
    dataset_names = [f"{row.page}/{row.data_set}" for row in manifest_df.collect()]
    actual = {
        name: bag(warehouse.table(f"pages/{name}").read()) for name in dataset_names
    }
    assert actual == {name: Counter(rows) for name, rows in EXPECTED.items()}

"""Publish the report site's data: four sorted extracts and the datasets for each page."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tailrace.concurrency import map_concurrently
from tailrace.operators.merge import union_all
from tailrace.operators.spreading import is_colocated_by_key, sort_by
from tailrace.reports import changes, options, overview, precipitation, reservoir
from tailrace.reports.selection import ReportSelection
from tailrace.sources.literals import create_literal_df
from tailrace.sources.table import Table
from tailrace.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Extract:
    """A full export of a mart, sorted by area and then by ``date_column``."""

    name: str
    mart: str
    date_column: str | None = None
    without: tuple[str, ...] = ()

    def table(self, output: Warehouse) -> Table:
        return output.table(f"extracts/{self.name}")

    def rows(self, mart: DataFrame) -> DataFrame:
        return sort_by(
            mart.drop(*self.without), *filter(None, ["el_area", self.date_column])
        )


AREAS = Extract("areas", "dim_el_area")
RESERVOIR_TRENDS = Extract(
    "reservoir_trends", "rpt_reservoir_trends", "observation_date"
)
PRECIPITATION_TRENDS = Extract(
    "precipitation_trends",
    "rpt_precipitation_trends",
    "week_start_date",
    ("avg_days_with_data",),
)
BIGGEST_CHANGES = Extract("biggest_changes", "rpt_biggest_changes", "observation_date")
EXTRACTS = (AREAS, RESERVOIR_TRENDS, PRECIPITATION_TRENDS, BIGGEST_CHANGES)


def write_extracts(marts: Mapping[str, DataFrame], output: Warehouse) -> DataFrame:
    """Overwrite the extracts under ``extracts/`` and return summary stats of the written files."""

    def write_extract(extract: Extract) -> DataFrame:
        table = extract.table(output)
        table.overwrite(extract.rows(marts[extract.mart]), keep_order=True)
        written = table.read()
        date_column = extract.date_column or lit(None).cast("date")
        return written.select(
            lit(extract.name).alias("extract_name"),
            lit(len(written.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct("el_area").alias("area_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )

    return union_all(map_concurrently(output.spark, write_extract, EXTRACTS))


def page_data(
    marts: Mapping[str, DataFrame],
    selection: ReportSelection,
    grouped: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Return the datasets for the four pages, keyed by ``<page>/<dataset>``.

    ``grouped`` names the marts that already have each area's rows in a single partition.
    """
    fill_df = marts[RESERVOIR_TRENDS.mart]
    precip_df = marts[PRECIPITATION_TRENDS.mart]
    events_df = marts[BIGGEST_CHANGES.mart]
    fill_selection = replace(
        selection, grouped_by_area=RESERVOIR_TRENDS.mart in grouped
    )
    precip_selection = replace(
        selection, grouped_by_area=PRECIPITATION_TRENDS.mart in grouped
    )
    return {
        "overview/area_options": options.area_options(fill_df),
        "overview/latest_reservoir": overview.latest_reservoir(fill_df),
        "overview/latest_precipitation": overview.latest_precipitation(precip_df),
        "overview/fill_with_precipitation": overview.fill_with_precipitation(
            fill_df, precip_df, selection
        ),
        "overview/recent_fill": overview.recent_fill(fill_df),
        "overview/weekly_precipitation": overview.build_precipitation_series(precip_df),
        "overview/cumulative_precipitation": overview.build_cumulative_precipitation_series(
            precip_df
        ),
        "reservoir/area_options": options.area_options(fill_df),
        "reservoir/year_options": options.year_options(fill_df),
        "reservoir/year_range": options.year_range(fill_df),
        "reservoir/timeline": reservoir.timeline(fill_df, fill_selection),
        "reservoir/year_overlay": reservoir.year_overlay(fill_df, fill_selection),
        "reservoir/key_figures": reservoir.key_figures(fill_df, selection),
        "precipitation/area_options": options.area_options(precip_df),
        "precipitation/year_options": options.year_options(precip_df),
        "precipitation/timeline": precipitation.timeline(precip_df, precip_selection),
        "precipitation/year_over_year": precipitation.year_over_year(
            precip_df, precip_selection
        ),
        "precipitation/weekly_overlay": precipitation.year_overlay(
            precip_df, precip_selection, [precipitation.WEEKLY]
        ),
        "precipitation/cumulative_overlay": precipitation.year_overlay(
            precip_df, precip_selection, [precipitation.CUMULATIVE]
        ),
        "precipitation/key_figures": precipitation.key_figures(precip_df, selection),
        "changes/area_options": options.area_options(events_df),
        "changes/year_options": options.year_options(events_df),
        "changes/top_fill_changes": changes.top_fill_changes(events_df, selection),
        "changes/top_precipitation_weeks": changes.top_precipitation_weeks(
            events_df, selection
        ),
        "changes/timeline": changes.build_timeline(fill_df, fill_selection),
    }


def write_pages(
    marts: Mapping[str, DataFrame],
    output: Warehouse,
    selection: ReportSelection,
    stored: bool = False,
) -> DataFrame:
    """Overwrite the datasets under ``pages/`` and return their written column and row counts.

    Each dataset contains all selected areas, identified by ``area_name``, so the number of jobs
    and files does not grow with the number of areas. Set ``stored`` if the marts are plain table
    scans: series then skip the shuffle if the files are colocated by area, as they are after a build.
    """
    trend_marts = (RESERVOIR_TRENDS.mart, PRECIPITATION_TRENDS.mart)
    colocated_marts = [
        name
        for name in trend_marts
        if stored and is_colocated_by_key(marts[name], "el_area")
    ]
    datasets = page_data(marts, selection, colocated_marts)

    def write_dataset(name: str) -> tuple[str, str, int, int]:
        table = output.table(f"pages/{name}")
        table.overwrite(datasets[name], keep_order=True)
        written = table.read()
        return *name.split("/"), len(written.columns), written.count()

    summary_rows = map_concurrently(output.spark, write_dataset, datasets)
    schema = "page string, data_set string, column_count int, row_count bigint"
    return create_literal_df(output.spark, summary_rows, schema)

"""The DAG of thirteen models, with their dependencies, definitions and data quality checks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailrace.ingest.price_areas import PRICE_AREAS
from tailrace.models import areas, events, precipitation, reservoir, staging
from tailrace.operators.checks import AcceptedValues, Check, NotNull, Unique
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse

RawTables = InputTables | Warehouse

RAW_TABLES = (
    "precipitation",
    "reservoir_stats",
    "reservoir_min_max_median",
    "areas_elspot",
)

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


@dataclass(frozen=True)
class Model:
    """A node in the model DAG. ``define`` receives the tables named in ``reads``, in order.

    ``condenses`` marks a small but expensive aggregate of the daily readings, which builds cache.
    ``unusable`` selects the rows that downstream models exclude, which builds quarantine.
    ``is_lookup`` marks a model joined to much larger ones, which builds broadcast if small enough.
    """

    name: str
    layer: str
    define: Callable[..., DataFrame]
    reads: tuple[str, ...]
    checks: tuple[Check, ...] = ()
    condenses: bool = False
    is_lookup: bool = False
    unusable: Callable[[DataFrame], DataFrame] | None = None

    @property
    def materialization(self) -> str:
        return "table" if self.layer == MARTS else "view"

    @property
    def view_name(self) -> str:
        return f"{self.layer}__{self.name}"

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.define(*(tables[name] for name in self.reads))


_AREA_NOT_NULL = NotNull("el_area")
_DATE_NOT_NULL = NotNull("observation_date")
_AREA_UNIQUE = Unique("el_area")
_AREA_ACCEPTED_VALUES = AcceptedValues("el_area", PRICE_AREAS)

# Models depend only on raw tables and earlier stages, so those in one stage can build concurrently.
STAGES = (
    (
        Model("stg_areas", STAGING, staging.stage_areas, reads=("areas_elspot",)),
        Model(
            "stg_precipitation",
            STAGING,
            staging.stage_precipitation,
            reads=("precipitation",),
            checks=(_DATE_NOT_NULL, NotNull("precipitation_mm")),
        ),
        Model(
            "stg_reservoir_stats",
            STAGING,
            staging.stage_reservoir_stats,
            reads=("reservoir_stats",),
            checks=(_AREA_NOT_NULL, _DATE_NOT_NULL, _AREA_ACCEPTED_VALUES),
            unusable=reservoir.undated_weeks,
        ),
        Model(
            "stg_reservoir_min_max_median",
            STAGING,
            staging.stage_bands,
            reads=("reservoir_min_max_median",),
            checks=(_AREA_NOT_NULL, NotNull("iso_week"), _AREA_ACCEPTED_VALUES),
        ),
    ),
    (
        Model(
            "int_stations",
            INTERMEDIATE,
            areas.stations,
            reads=("stg_precipitation",),
            checks=(NotNull("station_id"), Unique("station_id")),
            condenses=True,
        ),
        Model(
            "int_dimensions",
            INTERMEDIATE,
            areas.area_dimension,
            reads=("stg_areas", "stg_precipitation"),
            checks=(_AREA_NOT_NULL, _AREA_UNIQUE),
            condenses=True,
        ),
        Model(
            "int_precipitation_weekly",
            INTERMEDIATE,
            precipitation.weekly_precipitation,
            reads=("stg_precipitation",),
            checks=(_AREA_NOT_NULL,),
            condenses=True,
        ),
        Model(
            "int_reservoir_enriched",
            INTERMEDIATE,
            reservoir.enriched_weeks,
            reads=("stg_reservoir_stats", "stg_reservoir_min_max_median"),
            checks=(_AREA_NOT_NULL, _DATE_NOT_NULL),
        ),
    ),
    (
        Model(
            "dim_el_area",
            MARTS,
            lambda df: df,
            reads=("int_dimensions",),
            checks=(_AREA_NOT_NULL, _AREA_UNIQUE),
            is_lookup=True,
        ),
        Model(
            "fct_reservoir_weekly",
            MARTS,
            reservoir.weekly_fact,
            reads=("int_reservoir_enriched",),
            checks=(_AREA_NOT_NULL, _DATE_NOT_NULL),
        ),
    ),
    (
        Model(
            "rpt_reservoir_trends",
            MARTS,
            reservoir.reservoir_trends,
            reads=("fct_reservoir_weekly", "dim_el_area"),
        ),
        Model(
            "rpt_precipitation_trends",
            MARTS,
            precipitation.precipitation_trends,
            reads=("int_precipitation_weekly", "dim_el_area"),
        ),
        Model(
            "rpt_biggest_changes",
            MARTS,
            events.named_change_events,
            reads=("fct_reservoir_weekly", "int_precipitation_weekly", "dim_el_area"),
        ),
    ),
)

MODELS = tuple(model for stage in STAGES for model in stage)


def read_stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the marts that exist in the warehouse, keyed by name."""
    tables = {
        model.name: warehouse.mart(model.name)
        for model in MODELS
        if model.layer == MARTS
    }
    return {name: table.read() for name, table in tables.items() if table.exists()}


def load_models(
    raw: RawTables, warehouse: Warehouse | None = None
) -> dict[str, DataFrame]:
    """Return a lazy DataFrame for each model by name, reusing any marts stored in ``warehouse``."""
    tables = {name: raw.read(name) for name in RAW_TABLES} | (
        read_stored_marts(warehouse) if warehouse else {}
    )
    for model in MODELS:
        if model.name not in tables:
            tables[model.name] = model.rows(tables)
    return {model.name: tables[model.name] for model in MODELS}


def register_views(models: Mapping[str, DataFrame]) -> None:
    """Register models as session-scoped temp views named ``<layer>__<model>``."""
    for model in MODELS:
        if model.name in models:
            models[model.name].createOrReplaceTempView(model.view_name)

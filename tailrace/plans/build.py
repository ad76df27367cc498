"""Build the models stage by stage: staging and intermediate models as views, marts as tables."""

from contextlib import ExitStack
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame

from tailrace.concurrency import run_concurrently
from tailrace.operators.joins import broadcast_if_small
from tailrace.plans import quality
from tailrace.plans.lineage import (
    MARTS,
    MODELS,
    RAW_TABLES,
    STAGES,
    Model,
    RawTables,
    register_views,
)
from tailrace.sources.warehouse import Warehouse


class Checks(Enum):
    """How a build handles data quality checks."""

    SKIP = "skip"
    REPORT = "report"
    GATE = "gate"


@dataclass(frozen=True)
class ModelBuildResult:
    """The result of building a model. A skipped model has no rows, row count or check results."""

    model: Model
    rows: DataFrame | None = None
    row_count: int | None = None
    results: tuple[quality.CheckResult, ...] = ()

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.rows is None
            else sum(not result.passed for result in self.results)
        )

    @property
    def status(self) -> str:
        if self.rows is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


def build_models(
    raw_tables: RawTables,
    warehouse: Warehouse,
    checks: Checks = Checks.SKIP,
    count_rows: bool = False,
) -> list[ModelBuildResult]:
    """Build and publish all models, overwriting existing marts. The build is idempotent.

    With ``Checks.GATE``, a model that fails a check is still published, but its downstream
    models are skipped and keep their previous version. A missing raw table raises an error.
    ``count_rows`` requires an extra scan of the daily readings.
    """
    available = {name: raw_tables.read(name) for name in RAW_TABLES}
    build_results = {model.name: ModelBuildResult(model) for model in MODELS}
    with ExitStack() as cache_cleanup:
        for stage in STAGES:
            runnable = [
                model
                for model in stage
                if all(name in available for name in model.reads)
            ]
            actions = []
            for model in runnable:
                df = model.rows(available)
                if model.condenses:
                    cache_cleanup.callback(df.persist().unpersist)
                actions.append(
                    partial(_publish, model, df, warehouse, checks, count_rows)
                )
            for model, result in zip(
                runnable, run_concurrently(warehouse.spark, *actions)
            ):
                build_results[model.name] = result
                if checks is not Checks.GATE or not result.failed_checks:
                    df = result.rows
                    available[model.name] = (
                        broadcast_if_small(df) if model.is_lookup else df
                    )
    if checks is not Checks.SKIP:
        quality.report(
            check_result
            for result in build_results.values()
            for check_result in result.results
        )
    return list(build_results.values())


def _publish(
    model: Model,
    rows: DataFrame,
    warehouse: Warehouse,
    checks: Checks,
    count_rows: bool,
) -> ModelBuildResult:
    """Write the model if it is a mart, register its view, then check and count the published rows."""
    if model.layer == MARTS:
        warehouse.mart(model.name).overwrite(rows)
        rows = warehouse.mart(model.name).read()
    if model.unusable:
        warehouse.quarantine(model.name, "build").overwrite(model.unusable(rows))
    register_views({model.name: rows})
    check_results = (
        [] if checks is Checks.SKIP else quality.run_checks({model.name: rows})
    )
    return ModelBuildResult(
        model, rows, rows.count() if count_rows else None, tuple(check_results)
    )

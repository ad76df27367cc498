"""Run the models' data quality checks and store the failing rows."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tailrace.concurrency import map_concurrently
from tailrace.operators.checks import Check, find_failing_values, failure_weight
from tailrace.operators.merge import union_all
from tailrace.plans.lineage import MODELS, Model
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DETAILS_TABLE = "checks/details"


class CheckResult(NamedTuple):
    model: str
    check: Check
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def __str__(self) -> str:
        return f"{self.model}.{self.check.column} {self.check.name}: {self.failures} failures"


def get_failure_details(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that fails a check on the given models, with its row count."""
    return union_all(
        find_failing_values(models[model.name], model.checks).select(
            lit(model.name).alias("model"), "*"
        )
        for model in _get_models_with_checks(models)
    )


def run_checks(models: Mapping[str, DataFrame]) -> list[CheckResult]:
    """Count the failures of every check on the given models in a single query."""
    return (
        _count_failures(get_failure_details(models), models)
        if _get_models_with_checks(models)
        else []
    )


def store_failures(
    models: Mapping[str, DataFrame], warehouse: Warehouse
) -> list[CheckResult]:
    """Run the checks like ``run_checks``, and store the failure details and failing rows."""
    details_table = warehouse.table(DETAILS_TABLE)
    details_table.overwrite(get_failure_details(models))
    results = _count_failures(details_table.read(), models)

    def write_failing_rows(result: CheckResult) -> None:
        check = result.check
        table = warehouse.table(f"checks/{result.model}/{check.column}_{check.name}")
        if not result.passed:
            table.overwrite(check.offending_rows(models[result.model]))
        elif table.exists():
            table.overwrite(models[result.model].limit(0))

    map_concurrently(warehouse.spark, write_failing_rows, results)
    return results


def report(results: Iterable[CheckResult]) -> bool:
    """Log the overall status and any failed checks, and return whether all passed."""
    failed = [str(result) for result in results if not result.passed]
    if failed:
        log.warning("Data checks failed: %s", "; ".join(failed))
    else:
        log.info("Data checks passed")
    return not failed


def _get_models_with_checks(models: Mapping[str, DataFrame]) -> list[Model]:
    return [model for model in MODELS if model.checks and model.name in models]


def _count_failures(
    details: DataFrame, models: Mapping[str, DataFrame]
) -> list[CheckResult]:
    counts_df = details.groupBy("model", "column_name", "check_name").agg(
        F.sum(failure_weight())
    )
    failure_counts = {
        tuple(check_key): count for *check_key, count in counts_df.collect()
    }
    return [
        CheckResult(
            model.name,
            check,
            failure_counts.get((model.name, check.column, check.name), 0),
        )
        for model in _get_models_with_checks(models)
        for check in model.checks
    ]

"""Mergeable sketches for groups too large to sort or hold in memory."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# Maximum rank error of an estimated quantile, as a fraction of the group size.
QUANTILE_RANK_ERROR = 0.0005


def approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return named quantile aggregates that share one sketch. Each estimate is an observed value."""
    accuracy = round(1 / QUANTILE_RANK_ERROR)
    estimates = percentile_approx(column, list(probabilities.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]

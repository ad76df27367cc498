"""Fit one linear model per group from sufficient statistics aggregated in Spark.

A group's rows are never collected into one task; only its cross-product sums are, a few dozen values.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pandas_udf, posexplode

from tailrace.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Scaled normal equations with an eigenvalue below this are numerically singular.
_RANK_TOLERANCE = 1e-12


def compute_cross_products(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return each group's row count (``examples``) and cross-product sums (``products``) for ``fit``.

    The sums are the upper triangle of Z'Z, where Z holds a constant, the features and the target.
    """
    terms = [lit(1.0), *(col(name).cast("double") for name in [*features, target])]
    sums = [
        F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)
    ]
    return df.groupBy(*keys).agg(
        count("*").alias("examples"), array(sums).alias("products")
    )


def pool_cross_products(group_stats: DataFrame) -> np.ndarray:
    """Return the mean ``products`` per example across all groups, or an empty array if no rows."""
    sums = group_stats.select(posexplode("products")).groupBy("pos").agg(F.sum("col"))
    products = np.array([value for _, value in sorted(sums.collect())])
    return products / products[:1]


def solve(products: np.ndarray) -> tuple[np.ndarray, float, bool]:
    """Return the coefficients (intercept first), the RMSE, and whether the solution is unique."""
    size = int(np.sqrt(2 * len(products)))
    if not np.isfinite(products).all():
        return np.full(size - 1, np.nan), np.nan, False
    sums = np.zeros((size, size))
    sums[np.triu_indices(size)] = products
    sums += np.triu(sums, 1).T
    gram, moments = sums[:-1, :-1], sums[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    scaled_coefficients, _, rank, _ = np.linalg.lstsq(
        gram / np.outer(scale, scale), moments / scale, rcond=_RANK_TOLERANCE
    )
    coefficients = scaled_coefficients / scale
    squared_error = max(sums[-1, -1] - coefficients @ moments, 0.0)
    return (
        coefficients,
        float(np.sqrt(squared_error / sums[0, 0])),
        bool(rank == len(gram)),
    )


def fit(products: Column | str, prior: np.ndarray | float = 0.0) -> Column:
    """Apply ``solve`` to each row, returning a struct of ``coefficients``, ``rmse`` and ``is_unique``.

    ``prior`` holds the cross products of pseudo-observations, toward which each fit is shrunk.
    """

    @pandas_udf("coefficients array<double>, rmse double, is_unique boolean")
    def solve_udf(batch: pd.Series) -> pd.DataFrame:
        fits = [solve(group_products + prior) for group_products in batch]
        return pd.DataFrame(fits, columns=["coefficients", "rmse", "is_unique"])

    return solve_udf(products)


def predict(coefficients: Column, features: Sequence[str]) -> Column:
    terms = (coefficients[i] * col(name) for i, name in enumerate(features, start=1))
    return sum(terms, start=coefficients[0])

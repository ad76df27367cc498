"""Fit a two-way fixed effects model (period levels and member effects) by exact least squares.

Eliminating the levels from the normal equations leaves one equation per member; eliminating the
effects leaves one per period. Small groups are solved the first way, in a single task. Large
groups are hash-partitioned into blocks of members whose period equations can be summed, so no
task holds more than one block or one period-by-period matrix.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, pmod, xxhash64

from tailrace.operators.joins import broadcast_if_small
from tailrace.sources.scratch import materialize
from tailrace.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MEMBERS_PER_BLOCK = 1_000

# Eigenvalues of the scaled equations lie in [0, 1]; values below this are numerically zero.
_EIGENVALUE_TOLERANCE = 1e-11

# Columns summed across a group's blocks: the per-period vectors and the matrix entries.
_VECTOR_COLUMNS = ("right_side", "weight", "total")
_SUM_COLUMNS = ("entry", *_VECTOR_COLUMNS)


def estimate_member_effects(
    cells: DataFrame, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return each member's observation count (``cells``), ``mean`` and within-group ``effect``.

    The input has one ``value`` per string ``group``, string ``member`` and integer ``period``.
    Among all least-squares solutions, the one minimizing ``sum(cells * effect**2)`` is chosen.
    """
    cells = materialize(cells)
    member_stats = materialize(
        cells.groupBy("group", "member").agg(
            count("*").alias("cells"), avg("value").alias("mean")
        )
    )
    large_groups = (
        member_stats.groupBy("group")
        .agg(ceil(count("*") / members_per_block).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    if large_groups.isEmpty():
        effects = _solve_whole_groups(cells)
    else:
        large_groups = broadcast_if_small(materialize(large_groups))
        effects = _solve_whole_groups(
            cells.join(large_groups, "group", "left_anti")
        ).unionByName(_solve_in_blocks(cells.join(large_groups, "group")))
    return member_stats.join(effects, ["group", "member"])


def _solve_whole_groups(cells: DataFrame) -> DataFrame:
    schema = "group string, member string, effect double"
    return cells.groupBy("group").applyInArrow(_solve_group_effects, schema)


def _solve_in_blocks(cells: DataFrame) -> DataFrame:
    entry_schema = "group string, period int, other int, " + ", ".join(
        f"{c} double" for c in _SUM_COLUMNS
    )
    levels = (
        cells.groupBy("group", pmod(xxhash64("member"), "blocks").alias("block"))
        .applyInArrow(_build_block_equations, entry_schema)
        .groupBy("group", "period", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy("group")
        .applyInArrow(_solve_period_levels, "group string, period int, level double")
    )
    return (
        cells.join(levels.hint("merge"), ["group", "period"])
        .groupBy("group", "member")
        .agg(avg(col("value") - col("level")).alias("effect"))
    )


def _solve_group_effects(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    members, _, mask, values = _build_panel_matrices(cells)
    effects = _solve_min_norm(
        *_build_normal_equations(mask, values), weights=mask.sum(axis=1)
    )
    return _table(key, member=members, effect=effects)


def _build_block_equations(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Return the upper triangle of a block's matrix, with the vectors stored on diagonal entries."""
    _, periods, mask, values = _build_panel_matrices(cells)
    matrix, rhs = _build_normal_equations(mask.T, values.T)
    row_idx, col_idx = np.nonzero(np.triu(matrix) + np.eye(len(periods)))
    vectors = zip(_VECTOR_COLUMNS, (rhs, mask.sum(axis=0), values.sum(axis=0)))
    return _table(
        key,
        period=periods[row_idx],
        other=periods[col_idx],
        entry=matrix[row_idx, col_idx],
        **{name: vector[row_idx] * (row_idx == col_idx) for name, vector in vectors},
    )


def _solve_period_levels(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    periods, row_idx = np.unique(entries["period"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(periods, entries["other"].to_numpy())
    matrix = np.zeros((len(periods), len(periods)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = entries["entry"].to_numpy()
    rhs, weights, totals = (
        np.bincount(row_idx, entries[name].to_numpy()) for name in _VECTOR_COLUMNS
    )
    # The minimum-norm effects correspond to the levels closest to the unadjusted period means.
    means = totals / weights
    correction = _solve_min_norm(matrix, rhs - matrix @ means, weights)
    return _table(key, period=periods, level=means + correction)


def _build_panel_matrices(
    cells: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the members, the periods, and the member-by-period observation mask and values."""
    members = cells["member"].combine_chunks().dictionary_encode()
    periods, col_idx = np.unique(cells["period"].to_numpy(), return_inverse=True)
    row_idx = members.indices.to_numpy()
    mask, values = np.zeros((2, len(members.dictionary), len(periods)))
    mask[row_idx, col_idx] = 1
    values[row_idx, col_idx] = cells["value"].to_numpy()
    return members.dictionary, periods, mask, values


def _build_normal_equations(
    mask: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for the row effects, with the column effects eliminated."""
    normalized_mask = mask / mask.sum(axis=0)
    matrix = np.diag(mask.sum(axis=1)) - normalized_mask @ mask.T
    return matrix, values.sum(axis=1) - normalized_mask @ values.sum(axis=0)


def _solve_min_norm(
    matrix: np.ndarray, rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted minimum-norm solution of a singular linear system."""
    scale = np.sqrt(weights)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = eigenvectors[:, is_nonzero] / scale[:, None]
    return basis @ (basis.T @ rhs / eigenvalues[is_nonzero])


def _table(key: tuple[pa.Scalar, ...], **columns: np.ndarray | pa.Array) -> pa.Table:
    table = pa.table(columns)
    return table.append_column("group", pa.repeat(key[0], len(table)))

"""Resolve parent-child hierarchies of any depth by pointer jumping, in O(log depth) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.merge import union_all
from tailrace.sources.scratch import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"


def resolve_ancestry(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow parent links from each node to its topmost ancestor.

    ``nodes`` has one row per ``scope`` and ``id``, with a ``parent`` in the same scope and an
    ``is_marked`` flag. The result has each path's ``state``, its last node ``top``, its ``depth``
    and the ``first_marked`` node on it. A path that never terminates is cyclic and has nulls in
    the last three columns.

    Each iteration joins every unresolved path to the path starting at its current endpoint,
    doubling its length. Nothing is grouped by scope, and every join is between materialized
    tables, which lets Spark split a skewed parent key across many tasks.
    """
    is_unresolved = col("state").isNull()
    paths = materialize(_initialize_paths(materialize(nodes), scope))
    resolved = []
    unresolved_count = paths.filter(is_unresolved).count()
    previous_count = None
    # Each iteration resolves the shortest acyclic path, so no progress means only cycles remain.
    while unresolved_count not in (0, previous_count):
        all_paths = union_all([*resolved, paths])
        resolved.append(paths.filter(~is_unresolved))
        unresolved_paths = broadcast_if_small(
            paths.filter(is_unresolved), unresolved_count
        )
        paths = materialize(_extend_paths(unresolved_paths, all_paths, scope))
        unresolved_count, previous_count = (
            paths.filter(is_unresolved).count(),
            unresolved_count,
        )
    cyclic = paths.filter(is_unresolved).select(
        *scope, "id", lit(CYCLIC).alias("state")
    )
    return union_all([*resolved, paths.filter(~is_unresolved), cyclic])


def _initialize_paths(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    parents = nodes.select(
        *scope, col("id").alias("parent"), lit(True).alias("is_found")
    )
    parent_exists = col("is_found").isNotNull()
    return nodes.join(parents, [*scope, "parent"], "left").select(
        *scope,
        "id",
        when(col("parent").isNull(), ROOTED)
        .when(~parent_exists, ORPHANED)
        .alias("state"),
        when(parent_exists, col("parent")).otherwise(col("id")).alias("top"),
        parent_exists.cast("bigint").alias("depth"),
        when(col("is_marked"), col("id")).alias("first_marked"),
    )


def _extend_paths(
    unresolved_paths: DataFrame, all_paths: DataFrame, scope: Sequence[str]
) -> DataFrame:
    path_suffix = struct("state", "top", "depth", "first_marked").alias("rest")
    suffixes = all_paths.select(*scope, path_suffix, col("id").alias("top"))
    return unresolved_paths.join(suffixes, [*scope, "top"]).select(
        *scope,
        "id",
        "rest.state",
        "rest.top",
        (col("depth") + col("rest.depth")).alias("depth"),
        coalesce("first_marked", "rest.first_marked").alias("first_marked"),
    )

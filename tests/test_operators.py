from collections import Counter
from datetime import date, timedelta
from itertools import groupby
from random import Random

from tailrace.operators.ancestry import resolve_ancestry
from tailrace.operators.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    find_failing_values,
)
from tailrace.operators.day_runs import (
    day_block,
    aggregate_day_bitmask,
    find_consecutive_day_runs,
)
from tailrace.operators.merge import apply_changes, diff_snapshots
from tailrace.operators.ranking import with_row_number
from tests.builders import make_df
from tests.compare import bag


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = Random(5).sample(range(10_000), 900)
    rows = [("hot" if value % 10 else f"g{value % 7}", value) for value in values]
    numbered_df = with_row_number(
        make_df(spark, "g string, v int", rows), ["g"], ["v"], into="n"
    )
    assert bag(numbered_df) == Counter(
        (*row, row_number)
        for _, group in groupby(sorted(rows), key=lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    )


def test_consecutive_day_runs_match_reference_implementation(spark):
    rng, one_day = Random(6), timedelta(days=1)
    calendar = [date(1969, 3, 1) + n * one_day for n in range(700)]
    densities = {"sparse": 0.01, "half": 0.5, "dense": 0.99, "full": 1.0}
    days_by_key = {
        key: {d for d in calendar if rng.random() < densities[key]} for key in densities
    }
    days_by_key["block edges"] = {
        date(1970, 1, 1) + n * one_day for n in (59, 120, 179, 180)
    }
    rows = [(key, day) for key, days in days_by_key.items() for day in days] * 2
    grouped_by_block = make_df(spark, "key string, day date", rows).groupBy(
        "key", day_block("day")
    )
    runs_df = find_consecutive_day_runs(
        grouped_by_block.agg(aggregate_day_bitmask("day").alias("mask")), ["key"]
    )
    assert bag(runs_df) == Counter(
        (key, first_day, last_day)
        for key, days in days_by_key.items()
        for first_day, last_day in zip(
            sorted(day for day in days if day - one_day not in days),
            sorted(day for day in days if day + one_day not in days),
        )
    )


def traverse_ancestors(node: int, parents: dict[int, int | None]) -> tuple:
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return "cyclic", None, None, None
        path.append(parents[path[-1]])
    state = "rooted" if parents[path[-1]] is None else "orphaned"
    return state, path[-1], len(path) - 1, next((n for n in path if n % 17 == 3), None)


def test_ancestry_matches_reference_traversal_for_deep_chains_orphans_and_cycles(spark):
    rng = Random(7)
    parents_by_scope = {
        "chain": {n: n - 1 if n else None for n in range(300)},
        "ring with a tail": {n: (n + 1) % 9 if n < 9 else n - 1 for n in range(40)},
        "own parent": {3: 3},
        "random": {n: rng.choice([*range(110), None]) for n in range(100)},
    }
    rows = [
        (scope, node, parent, node % 17 == 3)
        for scope, parents in parents_by_scope.items()
        for node, parent in parents.items()
    ]
    nodes_df = make_df(
        spark, "scope string, id bigint, parent bigint, is_marked boolean", rows
    )
    expected = Counter(
        (scope, node, *traverse_ancestors(node, parents_by_scope[scope]))
        for scope, node, _, _ in rows
    )
    assert bag(resolve_ancestry(nodes_df, ["scope"])) == expected


def test_applying_snapshot_diff_reproduces_target_snapshot(spark):
    before_df = make_df(
        spark, "k int, v int", [(1, None), (2, None), (3, 3), (4, None)]
    )
    after_df = make_df(spark, "k int, v int", [(1, None), (2, 2), (3, 3), (5, None)])
    changes_df = diff_snapshots(before_df, after_df, ["k"])
    assert set(bag(changes_df)) == {
        (2, "update", 2),
        (4, "delete", None),
        (5, "insert", None),
    }
    assert bag(apply_changes(before_df, changes_df, ["k"])) == bag(after_df)


def test_nulls_fail_only_the_not_null_check(spark):
    df = make_df(spark, "c string", [("a",), ("a",), ("A",), (None,), (None,)])
    checks = [NotNull("c"), Unique("c"), AcceptedValues("c", ("a",))]
    assert set(bag(find_failing_values(df, checks))) == {
        ("c", "not_null", None, 2),
        ("c", "unique", "a", 2),
        ("c", "accepted_values", "A", 1),
    }
    failing_rows = [bag(check.offending_rows(df)) for check in checks]
    assert failing_rows == [{(None,): 2}, {("a",): 2}, {("A",): 1}]

from fractions import Fraction
from math import copysign, floor
from random import Random

from pyspark.sql import functions as F

from tailrace.functions import exact
from tests.builders import make_df


def spelled(value: float) -> Fraction:
    return Fraction(repr(value))


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    magnitude = Fraction(floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return float(magnitude if value >= 0 else -magnitude)


def generate_rounding_edge_cases(rng: Random, count: int) -> list[float]:
    """Generate a mix of rounding ties, near-ties and full-precision doubles."""
    boundary_values = [
        0.05,
        -0.05,
        0.04999999999999999,
        0.05000000000000001,
        1.005,
        0.62345,
        1e-17,
        -1e-17,
    ]
    generators = [
        lambda: rng.choice(boundary_values),
        lambda: round(rng.uniform(-2, 2), rng.randint(1, 5)),
        lambda: rng.randrange(-40, 40) / 20,
        lambda: rng.uniform(-1000, 1000),
    ]
    return [rng.choice(generators)() for _ in range(count)]


def make_grouped_data(spark, groups: list[list[float]]):
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    return make_df(spark, "g int, v double", rows).repartition(5).groupBy("g")


def test_rounding_uses_decimal_representation(spark):
    values = [*generate_rounding_edge_cases(Random(1), 5000), 1e15, -1e300]
    df = make_df(spark, "v double", [(value,) for value in values])
    result_df = df.select("v", exact.round_exact("v", 1), exact.to_percent("v", 2))
    for value, rounded, percent in result_df.collect():
        assert rounded == round_half_away_from_zero(spelled(value), 1)
        assert percent == round_half_away_from_zero(100 * spelled(value), 2)


def test_sums_and_means_of_unrounded_values_are_exact(spark):
    rng = Random(2)
    groups = [generate_rounding_edge_cases(rng, rng.randint(1, 4)) for _ in range(5000)]
    sums_df = make_grouped_data(spark, groups).agg(
        *map(F.sum, exact.split_for_exact_sum("v")), F.count("*")
    )
    result_exprs = exact.rounded_sum("a", "b", 1), exact.rounded_sum(
        "a", "b", 1, divisor="n"
    )
    for group_id, total, mean in (
        sums_df.toDF("g", "a", "b", "n").select("g", *result_exprs).collect()
    ):
        expected_total = sum(map(spelled, groups[group_id]))
        assert total == round_half_away_from_zero(expected_total, 1)
        assert mean == round_half_away_from_zero(
            expected_total / len(groups[group_id]), 1
        )


def test_aggregates_of_rounded_values_are_exact(spark):
    rng = Random(3)
    groups = [
        [rng.randint(-9999, 9999) / 100 for _ in range(n % 6 + 1)] for n in range(3000)
    ]
    agg_exprs = exact.total("v", 2, to=0), exact.mean("v", 2), exact.mean("v", 2, to=1)
    for group_id, *actual in make_grouped_data(spark, groups).agg(*agg_exprs).collect():
        total, count = sum(map(spelled, groups[group_id])), len(groups[group_id])
        assert actual == [
            round_half_away_from_zero(total, 0),
            *(round_half_away_from_zero(total / count, n) for n in (2, 1)),
        ]


def test_to_percent_preserves_null_and_avoids_negative_zero(spark):
    df = make_df(spark, "v double", [(None,), (-0.00001,)])
    (null_result,), (zero_result,) = df.select(exact.to_percent("v", 2)).collect()
    assert null_result is None
    assert copysign(1, zero_result) == 1


def test_ratio_to_percent_returns_null_for_zero_denominator(spark):
    df = make_df(spark, "part double, whole double", [(0.001, 0.8), (1.0, 0.0)])
    percentages = df.select(exact.ratio_to_percent("part", "whole", 3, to=2)).collect()
    assert percentages == [(0.13,), (None,)]

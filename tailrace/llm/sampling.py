"""Deterministic hash-based sampling that is stable across repartitioning and task retries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 1_000


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


@dataclass(frozen=True)
class TrainingSample:
    rows: DataFrame
    # Approximate number of distinct examples per label, before sampling.
    population: dict


def sample_training_examples(
    df: DataFrame, label_col: str, example_col: str, max_per_label: int
) -> TrainingSample:
    """Sample up to ``max_per_label`` distinct examples per label, taking those with the lowest hashes.

    Rows with a null label or example are dropped. Raises ``ValueError`` if there are more than
    ``MAX_LABELS`` labels, since classifier size grows with the label count. Rows are prefiltered
    within each partition, so little more than the sample is shuffled even when labels are skewed.
    """
    pairs = df.select(label_col, example_col).dropna()
    label_counts = pairs.groupBy(label_col).agg(approx_count_distinct(example_col))
    population = dict(
        sorted(
            map(tuple, label_counts.orderBy(label_col).limit(MAX_LABELS + 1).collect())
        )
    )
    if len(population) > MAX_LABELS:
        raise ValueError(f"Column {label_col} has more than {MAX_LABELS} labels")
    if not population:
        return TrainingSample(pairs.limit(0), population)
    rates = [(1.25 * max_per_label + 25) / max(size, 1) for size in population.values()]
    rate = map_from_arrays(lit(list(population)), lit(rates))[col(label_col)]
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(uniform(example_col), example_col)
    )
    candidates = pairs.filter(uniform(example_col) < rate).distinct()
    sample = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= max_per_label)
        .drop("rank")
    )
    return TrainingSample(sample, population)

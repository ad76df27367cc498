import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tailrace.llm import joins, sampling
from tailrace.llm.batches import ByteSet, add_text_metrics, tokenize
from tailrace.llm.components import connected_components
from tests.compare import bag
from tests.llm.corpus import documents, table


@given(st.lists(st.text("ab é,.\n", max_size=8), min_size=1, max_size=6))
def test_tokens_do_not_cross_text_boundaries(texts):
    sliced_array = pa.array(["skipped", *texts])[1:]
    tokens = tokenize(sliced_array, ByteSet.all_but(b" ,.\n"), marks=ByteSet(b",."))
    actual = pa.LargeListArray.from_arrays(tokens.bounds, tokens.values).to_pylist()
    assert actual == [re.findall(r"[abé]+|[,.]", text) for text in texts]


def test_text_metrics_are_computed_once_in_bounded_chunks(spark):
    def get_chunk_size(texts):
        return [[len(texts)] * len(texts)] * 2

    docs_df = documents(spark, ["x" * 1_000] * 100).coalesce(1)
    metrics_df = add_text_metrics(
        docs_df, "text", get_chunk_size, "size long, again long", chunk_bytes=10_000
    )
    assert bag(metrics_df, "size") == {(10,): 100}
    assert (
        metrics_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("measure_texts(")
        == 1
    )


def test_sample_is_bounded_distinct_and_deterministic(spark):
    label = when(col("id") < 5, "rare").when(col("id") % 7 > 0, "common")
    df = spark.range(5_000).select(
        label.alias("label"), (col("id") % 2_000).alias("example")
    )
    first_sample, second_sample = (
        bag(
            sampling.sample_training_examples(
                df.repartition(n), "label", "example", 50
            ).rows
        )
        for n in (1, 5)
    )
    assert first_sample == second_sample and set(first_sample.values()) == {1}
    assert Counter(label for label, _ in first_sample) == {"rare": 5, "common": 50}


def test_sampling_rejects_too_many_labels(spark):
    df = spark.range(sampling.MAX_LABELS + 1).withColumn("example", lit("x"))
    with pytest.raises(ValueError, match="labels"):
        sampling.sample_training_examples(df, "id", "example", 1)


def test_skew_aware_join_handles_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    skewed_df = spark.range(300).withColumn("key", greatest("id", lit(99)))
    key_stats_df = skewed_df.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("id").alias("first")
    )
    joined_df = joins.skew_aware_join(skewed_df, key_stats_df, "key")
    assert bag(joined_df, "id", "first") == Counter(
        (i, i * (i > 99)) for i in range(300)
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled_ids = random.Random(0).sample(range(1_000, 1_040), 40)
    edges = [
        *((i, i + 1) for i in range(40)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((500, i) for i in range(100, 400)),
        (-2, -1),
        (-1, -2),
        (77, 77),
    ]
    expected = {
        **dict.fromkeys(range(41), 0),
        **dict.fromkeys(shuffled_ids, 1_000),
        **dict.fromkeys([500, *range(100, 400)], 100),
        **dict.fromkeys([-1, -2], -2),
    }
    assert (
        dict(connected_components(table(spark, edges, "a long, b long")).collect())
        == expected
    )

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from tailrace.llm.queries import near_duplicate_groups
from tailrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tailrace.llm.vantage import (
    find_close_pairs,
    assign_overlapping_shards,
    find_spanning_edges,
)
from tests.compare import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids, prose, stored, table


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    return np.argwhere(np.triu(within_radius, 1)).tolist()


def compute_component_ids(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def scattered():
    """Return random fingerprints plus near neighbours, a long chain and a dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2_500))]
    bit_masks = [1 << bit for bit in range(64)]
    fingerprints += [
        value ^ sum(rng.sample(bit_masks, rng.randint(1, 4)))
        for value in fingerprints[:900]
    ]
    fingerprints += [fingerprints[5] ^ (4**step - 1) for step in range(32)]
    fingerprints += [fingerprints[6] ^ low_bits for low_bits in range(512)]
    return sorted(set(fingerprints))


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return signed, table(spark, zip(signed), "fingerprint long")


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_vantage_point_tree_matches_brute_force(spark, scattered, radius):
    signed, fingerprint_df = make_fingerprint_df(spark, scattered)
    expected = [
        tuple(sorted((signed[a], signed[b])))
        for a, b in brute_force_close_pairs(scattered, radius)
    ]
    assert bag(find_close_pairs(fingerprint_df, radius, shard_size=1_500)) == Counter(
        expected
    )


def test_shards_are_bounded_and_spanning_edges_preserve_components(spark, scattered):
    signed, fingerprint_df = make_fingerprint_df(spark, scattered)
    shard_sizes = bag(
        assign_overlapping_shards(fingerprint_df, 2, shard_size=1_500), "node"
    )
    assert max(shard_sizes.values()) <= 1_500 and shard_sizes.total() < 2 * len(signed)
    pairs = [(signed[a], signed[b]) for a, b in brute_force_close_pairs(scattered, 2)]
    edges = find_spanning_edges(fingerprint_df, 2, shard_size=1_500).collect()
    assert len(edges) < len(pairs) / 3
    assert compute_component_ids(signed, edges) == compute_component_ids(signed, pairs)


def test_finds_all_pairs_in_unsplittable_cluster(spark):
    hamming_ball = [0, *(1 << bit for bit in range(64))]
    assert (
        find_close_pairs(
            make_fingerprint_df(spark, hamming_ball)[1], 2, shard_size=8
        ).count()
        == 65 * 64 // 2
    )


def test_shards_large_dense_cluster_without_losing_pairs(spark):
    hypercube_df = spark.range(2**16).select(
        (col("id") * 2**47 - 2**62).alias("fingerprint")
    )
    assert (
        max(
            bag(
                assign_overlapping_shards(hypercube_df, 2, shard_size=20_000), "node"
            ).values()
        )
        < 25_000
    )
    # The highest of the 16 varying bits also flips the sign bit, adding 2 to the Hamming distance.
    n_neighbours = 15 + 15 * 14 // 2 + 1
    assert (
        find_close_pairs(hypercube_df, 2, shard_size=100_000).count()
        == 2**15 * n_neighbours
    )


def test_fingerprints_and_components_match_reference_on_corpus(spark, corpus_dir):
    docs = stored(corpus_dir, "documents")
    doc_ids = [doc["doc_id"] for doc in docs]
    fingerprints = [simhash(doc["text"]) for doc in docs]
    component_ids = compute_component_ids(
        doc_ids,
        [(doc_ids[a], doc_ids[b]) for a, b in brute_force_close_pairs(fingerprints, 2)],
    )
    expected = Counter(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(doc_ids, fingerprints)
    )
    grouped_df = near_duplicate_groups(spark, corpus_dir)
    assert bag(grouped_df, "doc_id", "fingerprint", "component_id") == expected


def test_groups_incremental_edits_transitively(spark):
    words = prose(2_300, 0).split()
    texts = [" ".join(words[start : start + 2_000]) for start in range(300)]
    fingerprints = list(map(simhash, texts))
    component_ids = compute_component_ids(
        range(300), brute_force_close_pairs(fingerprints, 2)
    )
    assert (
        max(
            (fingerprints[i] ^ fingerprints[root]).bit_count()
            for i, root in component_ids.items()
        )
        > 4
    )
    grouped_df = group_near_duplicates(documents(spark, texts))
    assert dict(grouped_df.select("doc_id", "component_id").collect()) == component_ids


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprint_df = fingerprint(documents(spark, ["One\t twÖ"]))
    assert fingerprint_df.select(
        col("fingerprint") == xxhash64(lit("one twÖ"))
    ).first()[0]


def test_handles_edge_case_rows(odd_docs):
    rows = group_near_duplicates(odd_docs).collect()
    expected = Counter((doc_id, simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == expected
    assert {row[2:] for row in rows if row.fingerprint == 0} == {(1, 4)}
    assert {row[2:] for row in rows if row.doc_id is None} == {(1, 4), (None, 1)}

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert ids(deduplicated_df) == {1: 1, 4: 1, 5: 1, 6: 2, None: 2, -8: 1, 9: 1, 10: 1}


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []

"""Tests for SimHash fingerprints, the trie join and near-duplicate clusters, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gripewatch.llm import queries
from gripewatch.llm.simhash import (
    find_near_pairs,
    partition_into_tries,
    drop_near_duplicates,
    link_fingerprints,
    mark_near_copies,
    simhash,
)
from gripewatch.operators.components import union_trees
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, read_column_by_id, table


def clustered_fingerprints(count):
    """Generate sorted, distinct fingerprints that form chains and dense clusters by Hamming distance."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        bits = rng.choice(
            [
                rng.getrandbits(64),
                rng.choice(fingerprints),
                rng.choice(fingerprints),
                fingerprints[1],
            ]
        )
        fingerprints.append(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(fingerprints))


def expected_classes(texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = brute_force.find_component_min_ids(fingerprints)
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    }


@given(st.text("aBÉ \t\n\x0b\x1c\xa0😀", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == brute_force.fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_trie_join_finds_each_pair_within_hamming_distance_once(max_distance):
    fingerprints = clustered_fingerprints(500)
    actual_pairs = np.concatenate(
        list(find_near_pairs(np.array(fingerprints, np.uint64), max_distance)), axis=1
    )
    all_pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(map(tuple, actual_pairs.T.tolist())) == [
        (a, b)
        for a, b in all_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_partitioning_dense_clusters_into_small_tries_preserves_connected_components(
    spark,
):
    fingerprints = clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(zip(signed), "bits long"), leaves_per_trie=40
    ).collect()
    endpoints = np.array(
        [[signed.index(edge.a), signed.index(edge.b)] for edge in edges]
    ).T
    roots = union_trees(np.arange(len(fingerprints)), endpoints)
    assert dict(enumerate(roots.tolist())) == brute_force.find_component_min_ids(
        dict(enumerate(fingerprints))
    )


def test_small_second_level_partitions_are_packed_into_bounded_tries(spark):
    shared_prefix_df = spark.range(20_000).selectExpr(
        "shiftrightunsigned(xxhash64(id), 10) AS bits"
    )
    tries_df = partition_into_tries(
        shared_prefix_df, max_distance=2, leaves_per_trie=1000
    )
    sizes = [size for _, size in tries_df.groupBy("trie").count().collect()]
    assert np.mean(sizes) > 200
    assert max(sizes) <= 1000


def test_clusters_near_duplicates_transitively_and_keeps_one_row_per_cluster(
    spark, many_tasks
):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = {900: None, 901: " \n", 902: "One", 903: "one\t"}
    for doc_id in rng.sample(range(500), 60):
        words[rng.randrange(400)] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    expected = expected_classes(texts)
    assert (
        collect_by_doc_id(
            mark_near_copies(table(spark, texts.items())), "fingerprint", "component_id"
        )
        == expected
    )
    deduplicated = collect_by_doc_id(
        drop_near_duplicates(table(spark, 2 * list(texts.items())))
    )
    assert set(deduplicated) == {component_id for _, component_id in expected.values()}


def test_query_matches_brute_force(spark, sample):
    actual = collect_by_doc_id(
        queries.simhash_near_dedup(spark, sample), "fingerprint", "component_id"
    )
    assert actual == expected_classes(read_column_by_id(sample))

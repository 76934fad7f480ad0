"""Tests for exact deduplication and the Bloom filter that selects duplicate candidates."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from gripewatch.llm import queries
from gripewatch.llm.exact_dedup import (
    MAX_BROADCAST_WORDS,
    RepeatFilter,
    drop_exact_duplicates,
    mark_exact_copies,
)
from tests.llm.brute_force import lower_ascii
from tests.llm.corpus import collect_by_doc_id, sha256, read_column_by_id, table

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def expected_dedup_results(texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize("max_broadcast_words", [MAX_BROADCAST_WORDS, 4])
def test_duplicates_match_brute_force_with_and_without_bloom_filter_folding(
    spark, many_tasks, max_broadcast_words
):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"Text {doc_id % 700}"
        for doc_id in range(1000)
    }
    texts |= {
        -1: None,
        -2: "",
        -3: "Éa",
        -4: "ÉA",
        -5: "éa",
        -6: "TEXT 1",
        -7: "text 1 ",
    }
    marked_df = mark_exact_copies(table(spark, texts.items()), max_broadcast_words)
    assert collect_by_doc_id(marked_df, *RESULT_COLUMNS) == expected_dedup_results(
        texts
    )


def test_keeps_one_row_per_duplicate_group_and_prefers_non_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    assert sorted(
        drop_exact_duplicates(table(spark, rows)).collect(), key=lambda row: row.text
    ) == [
        (1, "a"),
        (None, "b"),
        (1, "c"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests_df = spark.range(20_000).withColumn(
        "digest", sha2((col("id") % 19_000).cast("string"), 256)
    )
    candidate_ids = {
        row.id
        for row in RepeatFilter.of(digests_df)
        .probe(digests_df)
        .filter("maybe_repeated")
        .collect()
    }
    duplicate_ids = {*range(1000), *range(19_000, 20_000)}
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 100


def test_bloom_filter_detects_odd_and_even_sized_duplicate_groups(spark):
    copies_df = spark.range(3000).select("id", explode(sequence(lit(0), col("id") % 6)))
    digests_df = copies_df.withColumn("digest", sha2(col("id").cast("string"), 256))
    unique_df = (
        RepeatFilter.of(digests_df).probe(digests_df).filter(~col("maybe_repeated"))
    )
    assert {row.id % 6 for row in unique_df.collect()} == {0}


def test_query_matches_brute_force(spark, sample):
    assert collect_by_doc_id(
        queries.exact_dedup(spark, sample), *RESULT_COLUMNS
    ) == expected_dedup_results(read_column_by_id(sample))

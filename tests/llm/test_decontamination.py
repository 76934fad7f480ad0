"""Tests for benchmark decontamination, checked against a brute-force reference."""

import random

import pytest

from gripewatch.llm import queries
from gripewatch.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_overlapping_texts,
    sha256,
    read_column_by_id,
    table,
)

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    texts = {
        1: passage.upper() + " x" * 247,
        2: passage + " x" * 248,
        3: passage.replace("w12", "other"),
        4: "É",
    }
    docs_df = table(spark, texts.items())
    benchmark_df = table(spark, [(7, passage.replace(" ", ", ")), (8, "é")], "item_id")
    assert collect_by_doc_id(
        mark_contamination(docs_df, benchmark_df), *RESULT_COLUMNS
    ) == {
        1: (260, 13, [7], True),
        2: (261, 13, [7], False),
        3: (13, 0, [], False),
        4: (1, 0, [], False),
    }
    assert sorted(collect_by_doc_id(drop_contaminated(docs_df, benchmark_df))) == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_variable_length_items_match_brute_force_with_and_without_broadcast(
    spark, many_tasks, max_broadcast_bytes
):
    texts = generate_overlapping_texts(
        2,
        80,
        ["a", "B", "b", "é", "É", "7", "😀"],
        [" ", " ", ", ", "_", "\x00"],
        longest=25,
    )
    rng = random.Random(2)
    tokenized_docs = [text.split(" ") for text in texts.values() if text]
    items = [
        (i % 30, " ".join(rng.choice(tokenized_docs)[3 : 5 + i % 19]))
        for i in range(40)
    ]
    items += [
        (None, "7 7 a"),
        (50, None),
        (51, "?!"),
        (52, "😀"),
        (53, "a " * 30),
        *items[:3],
    ]
    docs_df = table(spark, texts.items())
    benchmark_df = table(spark, items, "item_id")
    actual = collect_by_doc_id(
        mark_contamination(
            docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
        ),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.compute_contamination(texts, items)


def test_empty_benchmark_produces_no_matches(spark):
    marked_df = mark_contamination(
        table(spark, [(1, "two words")]), table(spark, [], "item_id")
    )
    assert collect_by_doc_id(marked_df, *RESULT_COLUMNS) == {1: (2, 0, [], False)}


def test_query_matches_brute_force(spark, sample):
    expected = brute_force.compute_contamination(
        read_column_by_id(sample), list(read_column_by_id(sample, "benchmark").items())
    )
    result_df = queries.benchmark_decontamination(spark, sample)
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, is_contaminated) in expected.items()
    }
    assert any(is_contaminated for *_, is_contaminated in expected.values())

"""Tests for hash-based suffix sorting and byte-level deduplication, checked against a brute-force reference."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gripewatch.llm import matching, queries
from gripewatch.llm.suffix_dedup import HOT_ANCHOR_DOC_THRESHOLD, remove_repeated_bytes
from gripewatch.llm.suffix_sort import Suffixes, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_overlapping_texts,
    sha256,
    read_column_by_id,
    table,
)

RESULT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")


def expected_edits(texts, min_bytes):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(encoded[doc_id]),
            len(duplicate_positions),
            brute_force.positions_to_spans(duplicate_positions),
            bytes(
                byte
                for position, byte in enumerate(encoded[doc_id])
                if position not in duplicate_positions
            ),
        )
        for doc_id, duplicate_positions in brute_force.find_duplicate_positions(
            encoded, min_bytes, within_document=False
        ).items()
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=70).map(bytes),
    st.sampled_from([(), (1,)]),
)
def test_suffix_sort_is_lexicographic_despite_anagram_hash_collisions(text, hash_bases):
    starts = np.arange(len(text))
    suffixes = Suffixes(
        np.frombuffer(text, np.uint8)[None, :], 0 * starts, starts, len(text) - starts
    )
    order, lcp = sort_suffixes(suffixes, 0 * starts, hash_bases)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]


@pytest.mark.parametrize(
    ("min_bytes", "crowded"),
    [(50, HOT_ANCHOR_DOC_THRESHOLD), (50, 3), (7, HOT_ANCHOR_DOC_THRESHOLD), (200, 4)],
)
def test_edits_match_brute_force(spark, many_tasks, min_bytes, crowded):
    texts = generate_overlapping_texts(
        min_bytes,
        200,
        ["a", "b", "ab", "é", "😀", " ", "\x00"],
        [""],
        longest=2 * min_bytes,
    )
    texts |= {
        2000: "a" * 700,
        2001: "a" * 49,
        2002: "b" + "a" * 300 + "b",
        2003: "abc" * 200,
        2004: "cab" * 90,
    }
    result_df = remove_repeated_bytes(table(spark, texts.items()), min_bytes, crowded)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == expected_edits(
        texts, min_bytes
    )


def test_edits_match_brute_force_with_two_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_FAN_OUT", 3)
    texts = generate_overlapping_texts(1, 200, ["a", "b", "é", " "], [""], longest=100)
    assert collect_by_doc_id(
        remove_repeated_bytes(table(spark, texts.items())), *RESULT_COLUMNS
    ) == expected_edits(texts, 50)


@pytest.mark.parametrize("n_tasks", [200, 8_000, 200_000])
def test_fan_out_per_task_is_bounded_at_100_tb(n_tasks):
    route = matching.Route.to(10**14 // matching.TEXT_BYTES_PER_BUCKET, n_tasks)
    assert max(route.n_first, route.n_buckets / route.n_first) <= matching.MAX_FAN_OUT


def test_removed_spans_have_exact_boundaries_in_long_texts(spark):
    text = "".join(map(str, range(60_000)))
    texts = {
        1: text,
        2: "é" + text[7:150_000] + "!" + text[150_001:],
        3: text[65_500:65_550],
        4: text[65_500:65_549],
    }
    assert collect_by_doc_id(
        remove_repeated_bytes(table(spark, texts.items())), *RESULT_COLUMNS
    ) == expected_edits(texts, 50)


def test_long_periodic_runs_are_removed_only_from_later_documents(spark):
    texts = {
        1: "a" * 2_000_000,
        2: "b" + "a" * 60,
        3: "ab" * 40 + "a" * 49,
        4: "c" + "ab" * 500_000,
    }
    actual = collect_by_doc_id(
        remove_repeated_bytes(table(spark, texts.items())), "removed_spans"
    )
    assert actual == {
        1: ([],),
        2: ([(1, 61)],),
        3: ([(79, 129)],),
        4: ([(1, 1_000_001)],),
    }


def test_kept_text_is_valid_utf8_when_span_splits_multibyte_character(spark):
    docs_df = table(spark, [(1, "abcé"), (2, "xabcè")])
    actual = collect_by_doc_id(
        remove_repeated_bytes(docs_df, 4), "kept_bytes", "kept_text"
    )
    assert actual[2] == (b"x\xa8", "x\N{REPLACEMENT CHARACTER}")


def test_query_matches_brute_force(spark, sample):
    edits = expected_edits(read_column_by_id(sample), 50)
    actual = collect_by_doc_id(
        queries.suffix_array_dedup(spark, sample),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (*edit[:2], len(edit[2]), sha256(edit[3]))
        for doc_id, edit in edits.items()
    }

"""Tests for word-level substring deduplication, checked against a brute-force reference."""

import pytest

from gripewatch.llm import matching, queries
from gripewatch.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_overlapping_texts,
    sha256,
    read_column_by_id,
    table,
)


def expected_edits(texts, window_words):
    words = {
        doc_id: brute_force.split_on_whitespace(text) for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(words[doc_id]),
            len(duplicate_positions),
            brute_force.positions_to_spans(duplicate_positions),
            tuple(
                word
                for position, word in enumerate(words[doc_id])
                if position not in duplicate_positions
            ),
        )
        for doc_id, duplicate_positions in brute_force.find_duplicate_positions(
            words, window_words, within_document=True
        ).items()
    }


def collect_edits(result_df):
    edits = collect_by_doc_id(
        result_df, "n_words", "n_removed", "removed_spans", "kept_text"
    )
    return {
        doc_id: (*edit[:3], brute_force.split_on_whitespace(edit[3]))
        for doc_id, edit in edits.items()
    }


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_at_every_offset_pair_and_ignores_shorter_passages(spark):
    texts = {}
    for case, (offset_a, offset_b, n_words) in enumerate(
        (a, b, n) for a in range(13) for b in range(13) for n in (19, 20)
    ):
        passage = " ".join(f"{case}.{i}" for i in range(n_words))
        texts |= {
            2 * case: "x " * offset_a + passage,
            2 * case + 1: "y " * offset_b + passage,
        }
    assert collect_edits(
        remove_repeated_passages(table(spark, texts.items()))
    ) == expected_edits(texts, 20)


@pytest.mark.parametrize("window_words", [3, 20, 40])
def test_edits_match_brute_force(spark, many_tasks, window_words):
    words = ["a", "A", "é", "b\xa0c", "😀", "d.", "\x1c", "\x00"]
    texts = generate_overlapping_texts(
        window_words,
        150,
        words,
        [" "] * 6 + ["\n", " \t", "\x0b"],
        longest=3 * window_words,
    )
    texts |= {1000: "again " * 300, 1001: "again and " * 100}
    result_df = remove_repeated_passages(table(spark, texts.items()), window_words)
    assert collect_edits(result_df) == expected_edits(texts, window_words)


def test_edits_match_brute_force_with_two_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_FAN_OUT", 3)
    texts = generate_overlapping_texts(1, 150, list("abcdefgh"), [" "], longest=60)
    assert collect_edits(
        remove_repeated_passages(table(spark, texts.items()))
    ) == expected_edits(texts, 20)


def test_kept_text_preserves_whitespace(spark):
    docs_df = table(spark, [(1, "a b c"), (2, " one\n\ntwo a  b\nc\nthree ")])
    assert collect_by_doc_id(remove_repeated_passages(docs_df, 3), "kept_text") == {
        1: ("a b c",),
        2: (" one\n\ntwo\nthree ",),
    }


def test_query_matches_brute_force(spark, sample):
    edits = expected_edits(read_column_by_id(sample), 20)
    actual = collect_by_doc_id(
        queries.substring_dedup(spark, sample), "n_words", "n_removed", "kept_sha256"
    )
    assert actual == {
        doc_id: (*edit[:2], sha256(" ".join(edit[3]))) for doc_id, edit in edits.items()
    }

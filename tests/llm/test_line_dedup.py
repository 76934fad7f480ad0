"""Tests for deduplicating runs of consecutive lines, checked against a brute-force reference."""

import pytest

from gripewatch.llm import queries
from gripewatch.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_overlapping_texts,
    sha256,
    read_column_by_id,
    table,
)


def split_lines(texts):
    lines = {doc_id: text.split("\n") if text else [] for doc_id, text in texts.items()}
    nonblank_indices = {
        doc_id: [n for n, line in enumerate(doc_lines) if line.strip()]
        for doc_id, doc_lines in lines.items()
    }
    return (
        lines,
        nonblank_indices,
        {
            doc_id: tuple(lines[doc_id][n] for n in nonblank_indices[doc_id])
            for doc_id in texts
        },
    )


def expected_edits(texts, min_lines):
    lines, nonblank_indices, sequences = split_lines(texts)
    edits = {}
    for doc_id, duplicate_positions in brute_force.find_duplicate_positions(
        sequences, min_lines, within_document=True
    ).items():
        runs = [
            (nonblank_indices[doc_id][start], nonblank_indices[doc_id][end - 1] + 1)
            for start, end in brute_force.positions_to_spans(duplicate_positions)
        ]
        kept_lines = [
            line
            for n, line in enumerate(lines[doc_id])
            if not any(start <= n < end for start, end in runs)
        ]
        edits[doc_id] = (
            len(lines[doc_id]),
            len(lines[doc_id]) - len(kept_lines),
            runs,
            "\n".join(kept_lines),
        )
    return edits


def expected_maximal_runs(texts, min_lines):
    _, nonblank_indices, sequences = split_lines(texts)
    counts = {}
    for sequence in sequences.values():
        for start in range(len(sequence)):
            for end in range(start + min_lines, len(sequence) + 1):
                counts[sequence[start:end]] = counts.get(sequence[start:end], 0) + 1
    maximal_runs = {}
    for doc_id, sequence in sequences.items():
        spans = [
            (start, end)
            for start in range(len(sequence))
            for end in range(start + min_lines, len(sequence) + 1)
        ]
        repeated = {
            (start, end) for start, end in spans if counts[sequence[start:end]] > 1
        }
        runs = sorted(
            (start, end)
            for start, end in repeated
            if not {(start - 1, end), (start, end + 1)} & repeated
        )
        maximal_runs[doc_id] = (
            [
                (nonblank_indices[doc_id][start], nonblank_indices[doc_id][end - 1] + 1)
                for start, end in runs
            ],
        )
    return maximal_runs


def test_query_reports_and_removes_single_line_duplicates(spark, tmp_path):
    texts = {
        1: "a\nfooter\nb",
        2: "c\nfooter\nd",
        3: "alone",
        4: "alone",
        5: "echo\ne\necho",
    }
    table(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_doc_id(
        queries.line_dedup(spark, str(tmp_path)),
        "kept_sha256",
        "removed_runs",
        "repeated_runs",
    ) == {
        1: (sha256("a\nfooter\nb"), [], [(1, 2)]),
        2: (sha256("c\nd"), [(1, 2)], [(1, 2)]),
        3: (sha256("alone"), [], [(0, 1)]),
        4: (sha256(""), [(0, 1)], [(0, 1)]),
        5: (sha256("echo\ne"), [(2, 3)], [(0, 1), (2, 3)]),
    }


def test_min_lines_two_removes_later_runs_and_keeps_single_line_duplicates(spark):
    docs_df = table(
        spark,
        [
            (1, "menu\nhome\nfirst\nbye"),
            (2, "second\nmenu\n\nhome\nthird\nbye"),
            (3, "a\nb\na\nb\na"),
        ],
    )
    assert collect_by_doc_id(
        remove_repeated_lines(docs_df, min_lines=2),
        "kept_text",
        "removed_runs",
        "repeated_runs",
    ) == {
        1: ("menu\nhome\nfirst\nbye", [], [(0, 2)]),
        2: ("second\nthird\nbye", [(1, 4)], [(1, 4)]),
        3: ("a\nb", [(2, 5)], [(0, 3), (2, 5)]),
    }


@pytest.mark.parametrize(("min_lines", "n_distinct_lines"), [(1, 300), (2, 40), (5, 2)])
def test_edits_and_maximal_runs_match_brute_force(
    spark, many_tasks, min_lines, n_distinct_lines
):
    lines = [f"line {i}" for i in range(n_distinct_lines)]
    texts = generate_overlapping_texts(
        min_lines, 60, lines, ["\n"] * 8 + ["\n \n"], longest=9
    )
    edits = expected_edits(texts, min_lines)
    maximal_runs = expected_maximal_runs(texts, min_lines)
    result_df = remove_repeated_lines(table(spark, texts.items()), min_lines)
    actual = collect_by_doc_id(
        result_df, "n_lines", "n_removed", "removed_runs", "kept_text", "repeated_runs"
    )
    assert actual == {doc_id: edits[doc_id] + maximal_runs[doc_id] for doc_id in texts}


def test_query_matches_brute_force(spark, sample):
    edits = expected_edits(read_column_by_id(sample), 1)
    actual = collect_by_doc_id(
        queries.line_dedup(spark, sample),
        "n_lines",
        "n_removed",
        "removed_runs",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (*edit[:3], sha256(edit[3])) for doc_id, edit in edits.items()
    }
    assert any(n_removed for _, n_removed, *_ in actual.values())

"""Edge-case tests for every operator: nulls, duplicate rows, long texts, column name collisions and empty input."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gripewatch.llm import bpe, importance, toxicity
from gripewatch.llm.decontamination import mark_contamination
from gripewatch.llm.exact_dedup import mark_exact_copies
from gripewatch.llm.html_extraction import extract_main_text
from gripewatch.llm.line_dedup import remove_repeated_lines
from gripewatch.llm.simhash import mark_near_copies
from gripewatch.llm.substring_dedup import remove_repeated_passages
from gripewatch.llm.suffix_dedup import remove_repeated_bytes
from gripewatch.runtime.session import run_together
from tests.llm.corpus import (
    CLASHING_NAMES,
    LONG_TEXT,
    PASSAGE,
    require_tokenizer,
    table,
    with_clashing_columns,
)

ROWS = [
    (5, PASSAGE),
    (5, PASSAGE),
    (None, PASSAGE),
    (5, "other"),
    (6, None),
    (7, ""),
    (None, None),
    (8, LONG_TEXT),
]
BIAS_ONLY_MODEL = toxicity.ToxicityModel(
    np.empty(0, np.uint64), np.empty(0), bias=-7.0, leak=-7.0
)

# name -> (operator, output column, expected value for the duplicated row, expected value for its null-id copy)
OPERATORS = {
    "lines": (remove_repeated_lines, "n_removed", 0, 2),
    "passages": (remove_repeated_passages, "n_removed", 0, 30),
    "bytes": (remove_repeated_bytes, "n_removed", 0, len(PASSAGE)),
    "exact": (mark_exact_copies, "group_size", 3, 3),
    "near": (mark_near_copies, "component_id", 5, 5),
    "benchmark": (
        lambda df: mark_contamination(
            df, with_clashing_columns(table(df.sparkSession, ROWS[:5], "item_id"))
        ),
        "n_hit",
        30,
        30,
    ),
    "html": (
        lambda df: extract_main_text(df.withColumn("html", col("text"))),
        "n_chars",
        *[len(PASSAGE)] * 2,
    ),
    "tokens": (
        lambda df: bpe.decode(bpe.encode(df, require_tokenizer()), require_tokenizer()),
        "decoded_text",
        PASSAGE,
        PASSAGE,
    ),
    "toxicity": (
        partial(toxicity.score_toxicity, model=BIAS_ONLY_MODEL),
        "predicted",
        0,
        0,
    ),
    "quality": (
        lambda df: importance.resample(df, importance.fit_log_ratios(df, df), 1),
        "selected",
        1,
        1,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    operator, output_column, expected_for_duplicate, expected_for_null_id = OPERATORS[
        name
    ]

    def run_operator(rows):
        docs_df = with_clashing_columns(table(spark, rows)).withColumn(
            output_column.upper(), lit("replaced")
        )
        return operator(docs_df.withColumn("given", col("text"))).collect()

    output_rows, empty_output = run_together(
        spark, {"odd": partial(run_operator, ROWS), "empty": partial(run_operator, [])}
    ).values()
    assert empty_output == []
    assert Counter((row.doc_id, row.given) for row in output_rows) == Counter(ROWS)
    assert all(
        row[column] == column for row in output_rows for column in CLASHING_NAMES
    )
    assert {
        (row.doc_id, row[output_column]) for row in output_rows if row.given == PASSAGE
    } == {
        (5, expected_for_duplicate),
        (None, expected_for_null_id),
    }

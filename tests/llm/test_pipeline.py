"""Tests for each corpus pipeline stage, using a synthetic corpus with known rows to drop and edge cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gripewatch.runtime.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    PASSAGE,
    collect_by_doc_id,
    require_tokenizer,
    sha256,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    clean = {
        doc_id: " ".join(f"w{rng.randrange(300)}" for _ in range(60))
        for doc_id in range(200)
    }
    toxic = {
        doc_id: f"{clean[doc_id]}. You grumble{doc_id}!" for doc_id in range(0, 200, 5)
    }
    overlapping = {
        201: clean[1].upper(),
        202: clean[2].replace(" ", "\n"),
        203: f"{clean[3][:99]} {PASSAGE}",
    }
    return (
        clean
        | toxic
        | overlapping
        | {204: None, 205: "", 206: LONG_TEXT, None: "A text without an id."}
    )


def write_corpus(data_dir, rows):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:200]]
    tables = {
        "documents": (rows, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "benchmark": (
            [(1, PASSAGE)] if rows else [],
            {"item_id": pa.int64(), "text": pa.string()},
        ),
    }
    for name, (table_rows, schema) in tables.items():
        records = [dict(zip(schema, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, texts, tmp_path):
    require_tokenizer()
    rows = [*texts.items(), (4, texts[4])]
    data_dir = write_corpus(tmp_path, rows)
    docs_df = with_clashing_columns(table(spark, rows))
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 200, 5), [1, 4, 204], [202], [203]]
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.columns == docs_df.columns
        assert sorted(
            (row.doc_id for row in filtered_df.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str)
        docs_df = filtered_df
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_by_doc_id(tokens_df, "decoded_sha256") == {
        doc_id: (sha256(texts[doc_id]),) for doc_id in expected_ids
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    require_tokenizer()
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

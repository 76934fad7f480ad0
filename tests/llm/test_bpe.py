"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gripewatch.llm import bpe, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    require_tokenizer,
    sha256,
    read_column_by_id,
    table,
)

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "aa",
    *"\x85\xa01½😀語",
]


@pytest.fixture(scope="module")
def tokenizer():
    return require_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_matches_reference_and_round_trips(tokenizer, library, text):
    ids = bpe.Encoder(tokenizer).encode_all(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert bpe.Decoder(tokenizer).decode_all(ids) == [text]


def test_pre_tokenization_matches_reference_across_code_points(tokenizer, library):
    code_points = [
        code
        for code in range(min(sys.maxunicode, 0x34000))
        if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[i : i + 1000])
        for i in range(0, len(code_points), 1000)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.Encoder(tokenizer).encode_all(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, ids):
    decoded = bpe.Decoder(tokenizer).decode_all(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.read(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_handles_null_texts_and_long_words(spark, tokenizer, library):
    texts = {
        1: None,
        2: "",
        3: "ab" * 100_000,
        4: " " * 50_000 + "x",
        5: "a<|endoftext|> b",
    }
    decoded_df = bpe.decode(
        bpe.encode(table(spark, texts.items()), tokenizer), tokenizer
    )
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded_text") == {
        doc_id: (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in texts.items()
    }


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_doc_id(bpe.decode(tokens_df, tokenizer), "decoded_text") == {
        1: ("",),
        2: ("ab",),
    }


def test_query_matches_reference(spark, sample, library):
    expected = {}
    for doc_id, text in read_column_by_id(sample).items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded),
        )
    assert (
        collect_by_doc_id(
            queries.bpe_round_trip(spark, sample),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )

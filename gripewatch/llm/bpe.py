"""Byte-level BPE encoding and decoding, using the vocabulary from a `tokenizers` JSON file."""

import json
import re
import sys
import unicodedata
from array import array
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gripewatch.llm.batches import slice_udf
from gripewatch.llm.documents import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40

# Letters and numbers added in Unicode 16.0. The tokenizers library supports them; Python before 3.14 does not.
_NEWER_UNICODE_RANGES = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B "
    "1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C "
    "18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# The characters with Unicode's White_Space property.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")
_NO_SYMBOL = -1


def encode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add `token_ids` to every document, without added special tokens, truncation or padding.

    Null or empty text produces no tokens. See `documents` for other edge cases.
    """
    ids = slice_udf(docs.sparkSession, Encoder(tokenizer).encode_all, "array<int>")(
        text_or_empty()
    )
    return restore_columns_with_results(
        alias_passthrough_columns(docs), docs, token_ids=ids
    )


def decode(df: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Decode `token_ids` into a new `decoded_text` column.

    Special tokens are included in the output, null and unknown IDs are skipped, and invalid UTF-8 is replaced with
    U+FFFD. A null array decodes to an empty string.
    """
    decode_udf = slice_udf(df.sparkSession, Decoder(tokenizer).decode_all, "string")
    input_cols = ["token_ids"]
    return restore_columns_with_results(
        alias_passthrough_columns(df, input_cols),
        df,
        input_cols,
        decoded_text=decode_udf(col("token_ids")),
    )


def encode_and_decode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add `token_ids`, `packed_ids` (the IDs packed as little-endian uint32) and `decoded_text`.

    Results match `encode` followed by `decode`, but each task needs only one Python worker.
    """
    encoder = Encoder(tokenizer)
    decoder = Decoder(tokenizer)
    output_cols = ["token_ids", "packed_ids", "decoded_text"]

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode_all(texts)
        packed = [
            doc_tokens.values.to_numpy().astype("<u4").tobytes() for doc_tokens in ids
        ]
        return pa.StructArray.from_arrays(
            [ids, packed, decoder.decode_all(ids)], output_cols
        )

    udf = slice_udf(
        docs.sparkSession,
        round_trip,
        "token_ids array<int>, packed_ids binary, decoded_text string",
    )
    results = alias_passthrough_columns(docs).withColumn("trip", udf(text_or_empty()))
    return restore_columns_with_results(
        results, docs, **{name: col("trip")[name] for name in output_cols}
    )


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE model. A token pair has merge rank `ranks[left][right]` and merges into `merged_ids[rank]`."""

    spellings: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str | Path) -> "Tokenizer":
        """Read a tokenizer file. The file only needs to be accessible from the driver."""
        return cls.parse(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def parse(cls, json_text: str) -> "Tokenizer":
        """Build a tokenizer from JSON. Raise `ValueError` for unsupported settings that would affect token IDs."""
        spec = json.loads(json_text)
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        alphabet = _byte_alphabet()
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        # The last entry is for the word boundary sentinel (`_NO_SYMBOL`), which never merges.
        ranks = [{} for _ in range(max(id_to_bytes) + 2)]
        for rank, (left, right) in enumerate(merges):
            ranks[vocab[left]][vocab[right]] = rank
        return cls(
            spellings=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[vocab[character] for character in alphabet],
            ranks=ranks,
            merged_ids=[vocab[left + right] for left, right in merges],
            special_ids=special_ids,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode one word as token IDs by applying BPE merges in rank order, leftmost first.

        Symbols are stored in a doubly linked list and candidate merges in a min-heap. Stale heap entries are
        skipped when popped (lazy deletion), so a word of n bytes takes O(n log n) time.
        """
        ranks, size = self.ranks, len(word) + 2
        symbols = [_NO_SYMBOL, *map(self.byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_pos = [*range(-1, size - 1)]
        next_pos = [*range(1, size + 1)]
        # Pack rank and position into one integer, which is faster to compare than a tuple.
        heap = [
            rank * size + pos
            for pos in range(1, size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            merged_id = symbols[pos] = self.merged_ids[rank]
            symbols[second_pos] = _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Encoder:
    """Splits text on special tokens, pre-tokenizes it into words and applies BPE with a per-word cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        specials_by_length = sorted(tokenizer.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        self._special_ids = tokenizer.special_ids
        self._known_words = _WordCache(tokenizer)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        packed = [self._encode(text) for text in texts.to_pylist()]
        offsets = np.append(0, np.cumsum([len(ids) // 4 for ids in packed])).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _encode(self, text: str) -> bytes:
        parts = []
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                parts.append(array("i", [self._special_ids[segment]]).tobytes())
            else:
                max_code_point = (
                    sys.maxunicode
                    if _NON_BMP_PATTERN.search(segment)
                    else _MAX_BMP_CODE_POINT
                )
                parts += map(
                    self._known_words.__getitem__,
                    _word_pattern(max_code_point).findall(segment),
                )
        return b"".join(parts)


class Decoder:
    """Decodes token IDs to text by concatenating their byte sequences."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._unknown = len(tokenizer.spellings)
        self._spellings = pa.array([*tokenizer.spellings, b""], pa.binary())

    def decode_all(self, sequences: pa.ListArray) -> list[str]:
        """Decode each sequence of token IDs to a string."""
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        offsets = np.append(
            0, np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]


class _WordCache(dict):
    """A bounded per-task cache that maps words to packed token IDs and is cleared when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._tokenizer.merge(word.encode())).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@cache
def _word_pattern(last_character: int) -> re.Pattern:
    """Compile the byte-level pre-tokenizer regex. Omitting code points above `last_character` makes it much faster."""
    ranges = {
        category: [
            [int(bound, 16) for bound in span.split("-")] for span in spans.split()
        ]
        for category, spans in _NEWER_UNICODE_RANGES.items()
    }
    for category, group in groupby(
        range(last_character + 1), lambda code: unicodedata.category(chr(code))[0]
    ):
        if category in ranges:
            code_points = list(group)
            ranges[category].append([code_points[0], code_points[-1]])
    letters, numbers = (
        "".join(
            f"{chr(lo)}-{chr(hi)}"
            for lo, hi in ranges[category]
            if hi <= last_character
        )
        for category in "LN"
    )
    return re.compile(
        rf" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{_SPACES}{letters}{numbers}]+"
        rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to code points from U+0100 upwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in spec.get("added_tokens", [])
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefixes or suffixes is supported."
        )

"""Word-level substring deduplication using anchors sampled with a difference cover.

A difference cover is a set of residues modulo a period whose pairwise differences produce every residue. For any
two word positions, some shift smaller than the period therefore maps both into the cover. Hashing a short anchor
at only those positions is sufficient: two identical windows always share an aligned anchor.

Each shared anchor is then expanded to the full windows that contain it, which are compared by 128-bit hash. Windows
are grouped by hash rather than paired with the anchor's first occurrence, as a later one may give a longer match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gripewatch.llm import matching
from gripewatch.llm.batches import expand_counts, slice_udf, starts_run, to_utf8_bytes
from gripewatch.llm.documents import DOC_KEY, with_doc_key, restore_columns_with_results

WINDOW_WORDS = 20
MIN_ANCHOR_WORDS = 8

# Perfect difference sets keyed by period. These are the sparsest possible covers (Singer, 1938).
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages, adding `n_words`, `n_removed`, `removed_spans` and `kept_text` columns.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it falls in a window
    of `window_words` words that also occurs in an earlier document or earlier in the same one. Windows are matched
    against the original input. Spans are zero-based word offsets with an exclusive `end`. `kept_text` preserves the
    original whitespace, except before each removed word. See `documents` for edge cases.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    cover = Cover.for_window(window_words)
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select("doc_id", "text", *DOC_KEY)
    n_buckets = matching.bucket_count(keyed_docs)
    shared_anchors = matching.find_shared_anchors(
        texts, _AnchorMatcher(cover), n_buckets
    )
    duplicate_spans = matching.match(
        texts.join(shared_anchors, DOC_KEY), _WindowMatcher(cover), n_buckets
    )
    dedup_result = slice_udf(
        docs.sparkSession, _remove_spans_batch, _DEDUP_RESULT_SCHEMA
    )(struct("text", "found"))
    deduped = keyed_docs.join(duplicate_spans, DOC_KEY, "left").withColumn(
        "cut", dedup_result
    )
    return restore_columns_with_results(
        deduped,
        docs,
        **{name: col("cut")[name] for name in deduped.schema["cut"].dataType.names}
    )


@dataclass(frozen=True)
class Cover:
    """Anchor positions and length, chosen so that every window contains a full period of anchors."""

    window_words: int
    period: int

    @classmethod
    def for_window(cls, window_words: int) -> "Cover":
        """Return the sparsest cover whose anchors are long enough to make chance matches unlikely."""
        max_period = max(window_words - MIN_ANCHOR_WORDS + 1, 1)
        return cls(
            window_words,
            max(period for period in DIFFERENCE_COVERS if period <= max_period),
        )

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    def anchors(self, words: "Words") -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each anchor."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[words.position % self.period]
            & (words.remaining >= self.anchor_words)
        )
        return starts, np.fromiter(
            words.hashes(xxhash.xxh3_64_intdigest, starts, self.anchor_words), np.uint64
        )


class Words:
    """The flattened words of a batch of texts.

    For each word, `owner` is the index of its text, `position` is its index in that text, and `remaining` is the
    number of words left in the text, including itself.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized_texts, word_counts = [], []
        for text in to_utf8_bytes(texts):
            words = text.split()
            normalized_texts.append(b" ".join([*words, b""]))
            word_counts.append(len(words))
        self._text = b"".join(normalized_texts)
        self._starts = np.append(
            0, np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" ")) + 1
        )
        self.owner, self.position = expand_counts(np.array(word_counts))
        self.remaining = np.array(word_counts)[self.owner] - self.position

    def hashes(
        self, hash_function: Callable[[bytes], Any], starts: np.ndarray, n_words: int
    ) -> Iterator[Any]:
        """Hash the n-gram of `n_words` words at each index in `starts`."""
        byte_slices = map(
            slice,
            self._starts[starts].tolist(),
            self._starts[starts + n_words].tolist(),
        )
        return map(hash_function, map(self._text.__getitem__, byte_slices))


@dataclass(frozen=True)
class _AnchorMatcher(matching.SharedAnchorMatcher):
    cover: Cover

    def extract(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = Words(docs["text"])
        anchor_starts, keys = self.cover.anchors(words)
        yield matching.build_records(
            self.record, docs, words.owner[anchor_starts], key=keys, count=1
        )


@dataclass(frozen=True)
class _WindowMatcher(matching.Matcher):
    """Finds the word spans of windows around shared anchors that duplicate an earlier window."""

    cover: Cover
    record = np.dtype(
        [*matching.RECORD_HEADER_FIELDS, ("check", "<u8"), ("start", "<u4")]
    )

    def extract(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = Words(docs["text"])
        anchor_starts, keys = self.cover.anchors(words)
        shared_starts = np.append(
            anchor_starts[
                matching.is_in_low_halves(keys, _AnchorMatcher.shared_by(docs))
            ],
            np.iinfo(np.int64).max,
        )
        window_starts = np.flatnonzero(words.remaining >= self.cover.window_words)
        window_starts = window_starts[
            shared_starts[np.searchsorted(shared_starts, window_starts)]
            < window_starts + self.cover.period
        ]
        digests = b"".join(
            words.hashes(xxhash.xxh3_128_digest, window_starts, self.cover.window_words)
        )
        key, check = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        doc_idx = words.owner[window_starts]
        word_offsets = words.position[window_starts]
        yield matching.build_records(
            self.record, docs, doc_idx, key=key, check=check, start=word_offsets
        )

    def settle(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sort_keys = ("key", "check", *DOC_KEY, "start")
        records = records.take(
            np.lexsort([records[name] for name in reversed(sort_keys)])
        )
        # Duplicate input rows emit identical records, so deduplicate them first.
        records = records.compress(starts_run(*(records[name] for name in sort_keys)))
        is_first = starts_run(records["key"], records["check"])
        duplicates = records.compress(~is_first)
        spans = matching.build_matches(
            duplicates,
            duplicates["start"],
            duplicates["start"] + self.cover.window_words,
        )
        return records.compress(is_first), spans


def _remove_spans_batch(docs: pa.StructArray) -> list[tuple]:
    return list(
        map(
            _remove_spans,
            to_utf8_bytes(docs.field("text")),
            matching.unpack_document_matches(docs.field("found")),
        )
    )


def _remove_spans(
    text: bytes, found: np.ndarray
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    data = np.frombuffer(text + b" ", np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_boundaries = np.append(0, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1)
    starts, ends = matching.merge_spans(found)
    kept_slices = map(
        slice,
        [0, *word_boundaries[ends].tolist()],
        [*word_boundaries[starts].tolist(), len(text)],
    )
    spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return (
        len(word_boundaries) - 1,
        int((ends - starts).sum()),
        spans,
        b"".join(text[byte_slice] for byte_slice in kept_slices),
    )

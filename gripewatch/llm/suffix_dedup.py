"""Byte-level substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus would not fit in memory, so suffixes are partitioned into many small arrays. The
partition key is the suffix's *anchor*: the short substring with the lowest hash in its first `min_bytes` bytes (a
minimizer). Suffixes that share this prefix have the same anchor, so they sort next to each other in the same array.

1. Find the anchors shared by multiple documents. Only suffixes with a shared anchor can start a duplicate.
2. Shuffle consecutive suffixes with the same anchor together as one *snippet* of text. Sort the first suffix of
   each snippet to resolve exact duplicate snippets early.
3. Sort all suffixes of the remaining snippets. Common prefixes of `min_bytes` bytes identify the other duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    make_valid_utf8,
    shiftright,
    struct,
)

from gripewatch.llm import matching
from gripewatch.llm.batches import (
    concatenate,
    sliding_uint64_view,
    expand_counts,
    has_equal_neighbour,
    run_start_indices,
    find_runs,
    splitmix64_finalize,
    slice_udf,
    starts_run,
    to_utf8_bytes,
)
from gripewatch.llm.documents import DOC_KEY, with_doc_key, restore_columns_with_results
from gripewatch.llm.suffix_sort import Suffixes, sort_suffixes

MIN_BYTES = 50
HOT_ANCHOR_DOC_THRESHOLD = 2_000
MAX_HOT_ANCHORS = 1_000_000

_POSITIONS_PER_SCAN = 1 << 16
_SNIPPETS_PER_SORT = 1 << 13
_DEDUP_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_documents: int = HOT_ANCHOR_DOC_THRESHOLD,
) -> DataFrame:
    """Deduplicate substrings, adding `n_bytes`, `n_removed`, `removed_spans`, `kept_bytes` and `kept_text` columns.

    A byte of the UTF-8 text is removed if it falls in a substring of `min_bytes` bytes that also occurs in an earlier
    document. Substrings are matched against the original input, and duplicates within a single document are kept.
    Spans are maximal, zero-based byte ranges with an exclusive `end`. Removing a span may split a multi-byte
    character, which appears as U+FFFD in `kept_text`. See `documents` for edge cases.

    Suffixes whose anchor occurs in more than `crowded_documents` documents are partitioned by their full `min_bytes`
    prefix instead. This reduces skew from very common phrases and does not change the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select("doc_id", "text", *DOC_KEY)
    n_buckets = matching.bucket_count(keyed_docs)
    shared_anchors = matching.find_shared_anchors(
        texts, _AnchorMatcher(min_bytes), n_buckets
    )
    matcher = _SuffixArrayMatcher(
        min_bytes, _frequent_anchors(shared_anchors, crowded_documents)
    )
    duplicate_spans = matching.match(
        texts.join(shared_anchors, DOC_KEY), matcher, n_buckets
    )
    dedup_result = slice_udf(
        docs.sparkSession, _remove_spans_batch, _DEDUP_RESULT_SCHEMA
    )(struct("text", "found"))
    deduped = keyed_docs.join(duplicate_spans, DOC_KEY, "left").withColumn(
        "cut", dedup_result
    )
    result_columns = {
        name: col("cut")[name] for name in deduped.schema["cut"].dataType.names
    }
    return restore_columns_with_results(
        deduped,
        docs,
        **result_columns,
        kept_text=make_valid_utf8(col("cut.kept_bytes").cast("string")),
    )


class _Snippets(NamedTuple):
    """Runs of `count` consecutive suffixes that begin at `start` and share the anchor hash `key`."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray

    def where(self, mask: np.ndarray) -> "_Snippets":
        return _Snippets(*(field[mask] for field in self))


def _scan_snippets(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[_Snippets]:
    """Yield the snippets of the texts at `offsets` in `data`, scanning in cache-sized chunks."""
    anchor_bytes = (min_bytes + 1) // 2
    n_candidates = min_bytes - anchor_bytes + 1
    for chunk_start in range(0, len(data) - min_bytes + 1, _POSITIONS_PER_SCAN):
        chunk = data[chunk_start : chunk_start + _POSITIONS_PER_SCAN + min_bytes - 1]
        anchors = _hash_byte_windows(chunk, anchor_bytes)
        window_size = 1
        while window_size < n_candidates:
            step = min(window_size, n_candidates - window_size)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            window_size = window_size + step

        is_run_start = starts_run(anchors)
        boundaries = np.concatenate([offsets, offsets - min_bytes + 1]) - chunk_start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        run_starts = np.flatnonzero(is_run_start)
        # Split runs that exceed the maximum snippet size, which only happens for periodic text.
        run_idx, split_idx = expand_counts(
            -(-np.diff(run_starts, append=len(anchors)) // n_candidates)
        )
        start = run_starts[run_idx] + split_idx * n_candidates
        snippets = _Snippets(
            chunk_start + start,
            np.diff(start, append=len(anchors)),
            splitmix64_finalize(anchors[start]),
        )
        yield snippets.where(
            snippets.start + min_bytes
            <= offsets[_document_indices(offsets, snippets) + 1]
        )


def _hash_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` bytes in `data`."""
    n_windows = len(data) - size + 1
    blocks = sliding_uint64_view(data) << 8 * max(8 - size, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in [*range(0, size - 8, 8), max(size - 8, 0)]:
        hashes ^= hashes >> 32
        hashes += blocks[offset : offset + n_windows]
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _document_indices(offsets: np.ndarray, snippets: _Snippets) -> np.ndarray:
    return np.searchsorted(offsets, snippets.start, side="right") - 1


@dataclass(frozen=True)
class _AnchorMatcher(matching.SharedAnchorMatcher):
    min_bytes: int

    def extract(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        data, offsets = concatenate(to_utf8_bytes(docs["text"]))
        for snippets in _scan_snippets(data, offsets, self.min_bytes):
            doc_idx = _document_indices(offsets, snippets)
            order = np.argsort(snippets.key + doc_idx.astype(np.uint64))
            distinct_idx = np.sort(
                order[starts_run(snippets.key[order], doc_idx[order])]
            )
            yield matching.build_records(
                self.record,
                docs,
                doc_idx[distinct_idx],
                key=snippets.key[distinct_idx],
                count=1,
            )


@dataclass(frozen=True)
class _SuffixArrayMatcher(matching.Matcher):
    """Finds the byte spans where a suffix shares its `min_bytes` prefix with a suffix of an earlier document."""

    min_bytes: int
    crowded: np.ndarray

    @cached_property
    def record(self) -> np.dtype:
        fields = [
            ("start", "<u4"),
            ("length", np.min_scalar_type(self.width)),
            ("bytes", "u1", (self.width,)),
        ]
        return np.dtype([*matching.RECORD_HEADER_FIELDS, *fields])

    @property
    def width(self) -> int:
        """The maximum snippet length in bytes."""
        return self.min_bytes + self.min_bytes // 2

    def extract(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        data, offsets = concatenate(to_utf8_bytes(docs["text"]))
        windows = sliding_window_view(
            np.append(data, np.zeros(self.width, np.uint8)), self.width
        )
        shared_anchors = _AnchorMatcher.shared_by(docs)
        for candidates in _scan_snippets(data, offsets, self.min_bytes):
            candidates = candidates.where(
                matching.is_in_low_halves(candidates.key, shared_anchors)
            )
            is_hot = matching.is_in_low_halves(candidates.key, self.crowded)
            for snippets in (
                candidates.where(~is_hot),
                self._one_by_one(candidates.where(is_hot), data),
            ):
                doc_idx = _document_indices(offsets, snippets)
                length = snippets.count + self.min_bytes - 1
                yield matching.build_records(
                    self.record,
                    docs,
                    doc_idx,
                    key=snippets.key,
                    start=snippets.start - offsets[doc_idx],
                    length=length,
                    bytes=windows[snippets.start]
                    * (np.arange(self.width) < length[:, None]),
                )

    def settle(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unresolved, matches = [], []
        for snippets in _chunk_snippets(records):
            is_duplicate = _in_other_document(
                snippets, np.arange(len(snippets)), _first_matching_snippet(snippets)
            )
            duplicates = snippets.compress(is_duplicate)
            unresolved.append(snippets.compress(~is_duplicate))
            matches.append(
                matching.build_matches(
                    duplicates,
                    duplicates["start"],
                    duplicates["start"] + duplicates["length"],
                )
            )
        return np.concatenate(unresolved), np.concatenate(matches)

    def finish(self, records: np.ndarray) -> np.ndarray:
        order = np.argsort(records["key"])
        shared_key_records = records.take(
            order[has_equal_neighbour(records["key"][order])]
        )
        return np.concatenate(
            [
                super().finish(records),
                *map(self._partial_copies, _chunk_snippets(shared_key_records)),
            ]
        )

    def _partial_copies(self, snippets: np.ndarray) -> np.ndarray:
        """Find duplicate spans within unresolved snippets.

        Identical unresolved snippets belong to the same document, so only the first is suffix-sorted and its
        matches are reused for the rest.
        """
        first_snippet_idx = _first_matching_snippet(snippets)
        rows, columns = expand_counts(
            (snippets["length"] - self.min_bytes + 1)
            * (first_snippet_idx == np.arange(len(snippets)))
        )
        first_suffix_idx = _first_matching_suffix(
            snippets, rows, columns, np.full(len(rows), self.min_bytes)
        )
        duplicate_idx = np.flatnonzero(
            _in_other_document(snippets, rows, rows[first_suffix_idx])
        )
        run_starts, run_lengths = find_runs(
            rows[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
        )
        run_rows = rows[duplicate_idx[run_starts]]
        run_columns = columns[duplicate_idx[run_starts]]

        snippet_idx, run_offset = expand_counts(
            np.bincount(run_rows, minlength=len(snippets))[first_snippet_idx]
        )
        run_idx = np.searchsorted(run_rows, first_snippet_idx[snippet_idx]) + run_offset
        duplicates = snippets.take(snippet_idx)
        start = duplicates["start"] + run_columns[run_idx]
        return matching.build_matches(
            duplicates, start, start + run_lengths[run_idx] + self.min_bytes - 1
        )

    def _one_by_one(self, snippets: _Snippets, data: np.ndarray) -> _Snippets:
        """Explode snippets into one per suffix, keyed by the hash of its full `min_bytes` prefix."""
        if not len(snippets.start):
            return snippets
        snippet_idx, suffix_offset = expand_counts(snippets.count)
        start = snippets.start[snippet_idx] + suffix_offset
        hashes = _hash_byte_windows(
            data[start[0] : start[-1] + self.min_bytes], self.min_bytes
        )
        return _Snippets(
            start, np.ones_like(start), splitmix64_finalize(hashes[start - start[0]])
        )


def _chunk_snippets(snippets: np.ndarray) -> Iterator[np.ndarray]:
    """Split key-sorted snippets into chunks of a few thousand, keeping each key in a single chunk.

    Each chunk is sorted and deduplicated by key, document, start and length.
    """
    key_starts, _ = find_runs(snippets["key"])
    chunk_starts = key_starts[starts_run(key_starts // _SNIPPETS_PER_SORT)]
    sort_keys = ("key", *DOC_KEY, "start", "length")
    for chunk in np.split(snippets, chunk_starts)[1:]:
        chunk = chunk.take(np.lexsort([chunk[name] for name in reversed(sort_keys)]))
        yield chunk.compress(starts_run(*(chunk[name] for name in sort_keys)))


def _first_matching_snippet(snippets: np.ndarray) -> np.ndarray:
    rows = np.arange(len(snippets))
    return _first_matching_suffix(
        snippets, rows, np.zeros_like(rows), snippets["length"].astype(np.int64)
    )


def _first_matching_suffix(
    snippets: np.ndarray, rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each given suffix, return the index of the first suffix with the same prefix of `lengths` bytes.

    `snippets` must be a chunk from `_chunk_snippets`.
    """
    # A standard radix pass buckets the suffixes for the mergesort: by anchor, then by first, middle and last byte.
    data = snippets["bytes"]
    group = np.cumsum(starts_run(snippets["key"]))[rows]
    for offsets in (0, lengths // 2, lengths - 1):
        group = group << 8 | data[rows, columns + offsets]
    group_order = np.argsort(group, kind="stable")
    group_order = group_order[has_equal_neighbour(group[group_order])]

    unique_rows, row_idx = np.unique(rows[group_order], return_inverse=True)
    order, lcp = sort_suffixes(
        Suffixes(
            data[unique_rows], row_idx, columns[group_order], lengths[group_order]
        ),
        group[group_order],
    )
    suffix_array = group_order[order]
    first_match_idx = np.arange(len(rows))
    first_match_idx[suffix_array] = suffix_array[
        run_start_indices(lcp < lengths[suffix_array])
    ]
    return first_match_idx


def _in_other_document(
    snippets: np.ndarray, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    return np.logical_or.reduce(
        [snippets[name][rows] != snippets[name][other_rows] for name in DOC_KEY]
    )


def _frequent_anchors(shared_anchors: DataFrame, crowded_documents: int) -> np.ndarray:
    """Collect the most frequent anchors that occur in more than `crowded_documents` documents.

    The result is capped at `MAX_HOT_ANCHORS`. Any anchor beyond the cap is too small a share of the data to cause skew.
    """
    hot_anchors = shared_anchors.select(
        explode(
            F.filter("found", lambda found: shiftright(found, 32) > crowded_documents)
        )
    )
    top_anchors = hot_anchors.distinct().orderBy(desc("col")).limit(MAX_HOT_ANCHORS)
    return np.unique(top_anchors.toArrow()["col"].to_numpy().astype(np.uint32))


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
    starts, ends = (boundaries.tolist() for boundaries in matching.merge_spans(found))
    kept_bytes = b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return (
        len(text),
        len(text) - len(kept_bytes),
        list(zip(starts, ends, strict=True)),
        kept_bytes,
    )

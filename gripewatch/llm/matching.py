"""Group passage fingerprints across a corpus and collect the matches for each document.

A corpus produces a fingerprint every few words. Shuffling each as its own row would take several times the size
of the text, so they are stored as NumPy records and packed into one row per task and hash bucket. Records with equal
keys are combined before the shuffle and again while a bucket is read. A passage shared by a third of the corpus
therefore produces one record per task, and occupies one record in memory in the destination bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from gripewatch.llm.batches import (
    has_equal_neighbour,
    find_runs,
    splitmix64_finalize,
    starts_run,
    iter_text_slices,
)
from gripewatch.llm.documents import DOC_KEY, text_or_empty
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package, task_count, temporary_settings

TEXT_BYTES_PER_BUCKET = 12 << 20
BUFFER_BYTES = 24 << 20
MAX_FAN_OUT = 1 << 15

# Every record starts with these fields. The high 32 bits of `key` select the bucket and are not sent to it.
RECORD_HEADER_FIELDS = [("key", "<u8"), ("doc_no", "<i8"), ("text_hash", "<i8")]
MATCH_DTYPE = np.dtype([("doc_no", "<i8"), ("text_hash", "<i8"), ("value", "<i8")])

Batches = Iterator[pa.RecordBatch]


class Matcher(ABC):
    """Base class for passage matching. Defines how to extract records and combine those with equal keys."""

    record: np.dtype

    @abstractmethod
    def extract(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the records for a batch of documents."""

    @abstractmethod
    def settle(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Combine records sorted by key. Return those that may still match others, and the matches for the rest."""

    def finish(self, records: np.ndarray) -> np.ndarray:
        """Return the matches for records that are still pending after their entire bucket has been read."""
        return np.empty(0, MATCH_DTYPE)


class SharedAnchorMatcher(Matcher):
    """Finds anchors that occur more than once. Each match holds a count and the low 32 bits of the key.

    One match per shared anchor holds the total count; the others hold partial counts.
    """

    record = np.dtype([*RECORD_HEADER_FIELDS, ("count", "<u4")])

    def settle(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_first = starts_run(records["key"])
        totals = np.add.reduceat(
            records["count"], np.flatnonzero(is_first), dtype=np.int64
        )
        pending = records.compress(is_first)
        pending["count"] = np.minimum(totals, np.iinfo(np.int32).max)
        return pending, self._report(records.compress(~is_first))

    def finish(self, records: np.ndarray) -> np.ndarray:
        return self._report(records.compress(records["count"] > 1))

    @staticmethod
    def shared_by(docs: pa.RecordBatch) -> np.ndarray:
        """Return the anchors in the documents' `found` column, sorted for `is_in_low_halves`."""
        return np.sort(docs["found"].flatten().to_numpy().astype(np.uint32))

    @staticmethod
    def _report(records: np.ndarray) -> np.ndarray:
        return build_matches(
            records, records["count"], records["key"].astype(np.uint32)
        )


@dataclass(frozen=True)
class Route:
    """Shuffle plan that partitions records into `n_buckets` hash ranges, using `n_first` ranges in the first stage.

    The bucket count grows with the corpus while a task's buffer size is fixed, so packed rows would shrink to one
    record each. Above `MAX_FAN_OUT` buckets, records are therefore shuffled to coarser ranges first, then repacked.
    """

    n_buckets: int
    n_first: int

    @classmethod
    def to(cls, n_buckets: int, n_tasks: int) -> "Route":
        """Plan a direct shuffle, or a two-stage one with at least one first-stage range per task where possible."""
        n_first = (
            n_buckets
            if n_buckets <= MAX_FAN_OUT
            else min(max(isqrt(n_buckets), n_tasks), MAX_FAN_OUT)
        )
        return cls(n_buckets, n_first)

    def pack(self, **records_by_kind: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows for the first shuffle stage."""
        return _pack(
            self.n_first, records_by_kind, whole_keys=self.n_first < self.n_buckets
        )

    def refine(self, blocks: DataFrame, **dtypes: np.dtype) -> DataFrame:
        """Repack first-stage rows into rows for the final buckets, if needed."""
        if self.n_first == self.n_buckets:
            return blocks
        return _map_buckets(
            blocks, partial(self._repack, dtypes), _block_schema(**dtypes)
        )

    def _repack(self, dtypes: dict[str, np.dtype], batches: Batches) -> Batches:
        for batch in batches:
            records = {
                kind: _unpack(batch, kind, dtype, whole_keys=True)
                for kind, dtype in dtypes.items()
            }
            yield _pack(self.n_buckets, records)


def bucket_count(rows: DataFrame) -> int:
    """Return a multiple of the task count large enough for each bucket's distinct records to fit in memory."""
    n_bytes = rows.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    n_tasks = task_count(rows.sparkSession)
    return n_tasks * (n_bytes // (n_tasks * TEXT_BYTES_PER_BUCKET) + 1)


def match(rows: DataFrame, matcher: Matcher, n_buckets: int) -> DataFrame:
    """Run `matcher` on keyed documents. Return `DOC_KEY` and the sorted matches `found` for each matched document."""
    ship_package(rows.sparkSession)
    route = Route.to(n_buckets, task_count(rows.sparkSession))
    dtypes = {"open": matcher.record, "found": MATCH_DTYPE}
    # The map-side combine depends on row order, so sort to keep task retries deterministic.
    sorted_docs = rows.sortWithinPartitions(DOC_KEY)
    records = route.refine(
        sorted_docs.mapInArrow(
            partial(_combine_and_partition, matcher, route), _block_schema(**dtypes)
        ),
        **dtypes,
    )
    matches = _map_buckets(
        records,
        partial(_search_bucket, matcher, route),
        _block_schema(found=MATCH_DTYPE),
    )
    matches = route.refine(matches, found=MATCH_DTYPE)
    return _map_buckets(
        matches, _group_by_document, "doc_no long, text_hash long, found array<long>"
    )


def find_shared_anchors(
    rows: DataFrame, anchor_matcher: SharedAnchorMatcher, n_buckets: int
) -> DataFrame:
    """Run `match` on the anchors, materialize the result, and clean up shuffle files before the next search."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(match(rows, anchor_matcher, n_buckets))


def build_records(
    dtype: np.dtype,
    docs: pa.RecordBatch,
    doc_idx: np.ndarray,
    **fields: np.ndarray | int,
) -> np.ndarray:
    """Build records from `fields` and the keys of the documents at row indices `doc_idx`."""
    records = np.empty(len(doc_idx), dtype)
    for name in DOC_KEY:
        records[name] = docs[name].to_numpy()[doc_idx]
    for name, values in fields.items():
        records[name] = values
    return records


def build_matches(
    records: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Build a match for each record's document by packing two 32-bit values, such as a span's start and end."""
    matches = np.empty(len(records), MATCH_DTYPE)
    for name in DOC_KEY:
        matches[name] = records[name]
    matches["value"] = first.astype(np.int64) << 32 | second.astype(np.int64)
    return matches


def merge_spans(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in one document's sorted matches and return their starts and ends."""
    starts = found >> 32
    ends = np.maximum.accumulate(found & 0xFFFFFFFF)
    is_new_span = np.ones(len(found), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def unpack_document_matches(found: pa.ListArray) -> list[np.ndarray]:
    """Split a column of matches into one array per document. Nulls become empty arrays."""
    return np.split(
        found.flatten().to_numpy(),
        np.cumsum(found.value_lengths().fill_null(0).to_numpy())[:-1],
    )


def is_in_low_halves(keys: np.ndarray, low_halves: np.ndarray) -> np.ndarray:
    """Check whether the low 32 bits of each key are in the sorted array `low_halves`."""
    if not len(low_halves):
        return np.zeros(len(keys), bool)
    lookup_keys = keys.astype(np.uint32)
    return (
        low_halves.take(np.searchsorted(low_halves, lookup_keys), mode="clip")
        == lookup_keys
    )


def _map_buckets(
    blocks: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream the blocks of each bucket through `func`."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    partitioned = blocks.repartitionById(task_count(blocks.sparkSession), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def _combine_and_partition(matcher: Matcher, route: Route, batches: Batches) -> Batches:
    """Combine a task's records map-side, then pack the pending records and matches for the shuffle."""
    for records in _rebatch(
        records
        for docs in iter_text_slices(batches)
        for records in matcher.extract(docs)
    ):
        pending, matches = _reduce_records(matcher, records)
        yield route.pack(open=pending, found=matches)


def _search_bucket(matcher: Matcher, route: Route, batches: Batches) -> Batches:
    return (
        route.pack(found=matches)
        for matches in _rebatch(_find_bucket_matches(matcher, batches))
    )


def _find_bucket_matches(matcher: Matcher, batches: Batches) -> Iterator[np.ndarray]:
    buffer, max_bytes = [], BUFFER_BYTES
    for batch in batches:
        yield _unpack(batch, "found", MATCH_DTYPE)
        buffer.append(_unpack(batch, "open", matcher.record))
        if sum(records.nbytes for records in buffer) > max_bytes:
            pending, matches = _reduce_records(matcher, _drain(buffer))
            buffer, max_bytes = [pending], max(max_bytes, 2 * pending.nbytes)
            yield matches
    pending, matches = _reduce_records(matcher, _drain(buffer))
    yield matches
    yield matcher.finish(pending)


def _reduce_records(
    matcher: Matcher, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(np.ascontiguousarray(records["key"]))
    is_unique = ~has_equal_neighbour(records["key"][order])
    if is_unique.all():
        return records.take(order), np.empty(0, MATCH_DTYPE)
    pending, matches = matcher.settle(records.take(order[~is_unique]))
    return np.concatenate([records.take(order[is_unique]), pending]), matches


def _rebatch(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into batches of roughly `BUFFER_BYTES`."""
    buffer, n_bytes = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        n_bytes += array.nbytes
        if n_bytes >= BUFFER_BYTES:
            n_bytes = 0
            yield _drain(buffer)
    if buffer:
        yield _drain(buffer)


def _drain(arrays: list[np.ndarray]) -> np.ndarray:
    concatenated = np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
    arrays.clear()
    return concatenated


def _group_by_document(batches: Batches) -> Batches:
    """Group a bucket's matches into one row per document, deduplicating matches from repeated document rows."""
    matches = np.empty(0, MATCH_DTYPE)
    for new_matches in _rebatch(
        _unpack(batch, "found", MATCH_DTYPE) for batch in batches
    ):
        matches = _drain([matches, new_matches])
        matches = matches.take(
            np.lexsort([matches["value"], matches["text_hash"], matches["doc_no"]])
        )
        matches = matches.compress(
            starts_run(*(matches[name] for name in MATCH_DTYPE.names))
        )
    starts, _ = find_runs(matches["doc_no"], matches["text_hash"])
    values = pa.ListArray.from_arrays(
        np.append(starts, len(matches)).astype(np.int32), matches["value"].copy()
    )
    yield pa.record_batch(
        [*(matches[name][starts] for name in DOC_KEY), values], [*DOC_KEY, "found"]
    )


def _block_schema(**dtypes: np.dtype) -> str:
    """Return the schema for packed records, with one binary column per field of each record kind."""
    fields = (
        f"{kind}_{name} binary"
        for kind, dtype in dtypes.items()
        for name in dtype.names
    )
    return ", ".join(["bucket int", *fields])


def _pack(
    n_buckets: int, records_by_kind: dict[str, np.ndarray], whole_keys: bool = False
) -> pa.RecordBatch:
    """Pack one row per non-empty bucket. Pending (`open`) records are partitioned by key, and matches by document."""
    bucket_ids = {}
    for kind, records in records_by_kind.items():
        hashes = (
            records["key"]
            if kind == "open"
            else splitmix64_finalize(
                (records["text_hash"] ^ records["doc_no"]).view("u8")
            )
        )
        bucket_ids[kind] = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    all_bucket_ids = np.concatenate(list(bucket_ids.values()))
    min_bucket = all_bucket_ids.min(initial=n_buckets)
    buckets = min_bucket + np.flatnonzero(np.bincount(all_bucket_ids - min_bucket))
    columns = {"bucket": pa.array(buckets, pa.int32())}
    for kind, records in records_by_kind.items():
        # Keep each document's records contiguous so that its id and hash compress well.
        order = np.argsort(bucket_ids[kind] << 32 | records["doc_no"] & 0xFFFFFFFF)
        offsets = np.append(
            np.searchsorted(bucket_ids[kind][order], buckets), len(records)
        )
        sorted_records = records.take(order)
        for name in records.dtype.names:
            columns[f"{kind}_{name}"] = _pack_field(
                sorted_records[name],
                _serialized_dtype(records.dtype, name, whole_keys),
                offsets,
            )
    return pa.record_batch(columns)


def _pack_field(
    values: np.ndarray, serialized_dtype: np.dtype, offsets: np.ndarray
) -> pa.Array:
    values = np.ascontiguousarray(values, serialized_dtype.base)
    if serialized_dtype.shape:
        # Shuffle compression only exploits repeated sequences, which are rare in short, unrelated texts.
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [
                compressor.compress(block.tobytes())
                for block in np.split(values, offsets[1:-1])
            ]
        )
    buffers = [
        None,
        pa.py_buffer((offsets * serialized_dtype.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(
    batch: pa.RecordBatch, kind: str, dtype: np.dtype, whole_keys: bool = False
) -> np.ndarray:
    fields = {}
    for name in dtype.names:
        blocks = batch[f"{kind}_{name}"].to_pylist()
        if dtype[name].shape:
            blocks = map(zstandard.ZstdDecompressor().decompress, blocks)
        fields[name] = np.frombuffer(
            b"".join(blocks), _serialized_dtype(dtype, name, whole_keys)
        )
    records = np.empty(len(fields["doc_no"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _serialized_dtype(dtype: np.dtype, name: str, whole_keys: bool) -> np.dtype:
    return np.dtype("<u4") if name == "key" and not whole_keys else dtype[name]

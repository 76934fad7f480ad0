"""Helpers for processing text in Python using Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gripewatch.runtime.session import ship_package

MAX_SLICE_BYTES = 1 << 19


def slice_udf(
    spark: SparkSession, func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a column. `func` must return one value per row.

    The UDF is marked nondeterministic so that Spark does not duplicate it into filters or projections, and each
    row is evaluated only once.
    """
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield pa.array(func(batch[row_slice]), arrow_type)

    return arrow_udf(apply, spark_type).asNondeterministic()


def iter_slices(
    values: pa.Array, target_size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `target_size` bytes or list elements. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts, lengths = find_runs((np.cumsum(sizes) - sizes) // target_size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches with `iter_slices`, based on the size of the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concatenate(
    texts: list[bytes], separator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts, each followed by `separator`, and their start offsets plus the end offset."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(separator)
    return np.frombuffer(separator.join([*texts, b""]), np.uint8), np.append(
        0, np.cumsum(sizes)
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def starts_run(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(starts_run(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that equal the previous or next value."""
    is_start = starts_run(values)
    return ~(is_start & np.roll(is_start, -1))


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each row."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row index `i` repeated `counts[i]` times, and the zero-based position of each repetition."""
    counts = counts.astype(np.int64)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )

"""Group similarly worded items into bounded-size shards and compute similarities within each shard."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gripewatch.operators.numbering import number_rows
from gripewatch.operators.small_tables import broadcast_if_small
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package, task_count

ORDERINGS = 3
_HASHES_PER_KEY = 8
_NUMBERS_PER_STEP = 1 << 17
# Once a word occurs in one of every this many rows, a dense indicator array is faster to count than its posting list.
_ROWS_PER_POSTING = 256
_FLAG_BYTES = 32 << 20


@dataclass(frozen=True)
class Shards:
    """Items assigned a `shard` ID within their `scope`, plus any scopes `split` across multiple shards."""

    rows: DataFrame
    split: DataFrame | None

    @classmethod
    def of(cls, items: DataFrame, rows_per_shard: int) -> "Shards":
        """Shard a materialized DataFrame of items with `node` (unique), `scope` and `words` columns.

        A scope within `rows_per_shard` becomes a single shard, so all its items can be compared. A larger scope is
        hash-partitioned by `node` and also range-partitioned along `ORDERINGS` MinHash sort orders, which place items
        closer together the more words they share (Bawa, Condie and Ganesan, 2005). No item is dropped and the cost
        stays linear.
        """
        shard_counts = items.groupBy("scope").agg(
            ceil(count("*") / rows_per_shard).alias("shards")
        )
        split_scopes = shard_counts.filter(col("shards") > 1)
        n_split = split_scopes.count()
        if n_split == 0:
            return cls(items.withColumn("shard", lit(0)), None)

        split_scopes = broadcast_if_small(materialize(split_scopes), n_split)
        hash_bucket = pmod(xxhash64("node"), coalesce("shards", lit(1)))
        hash_shards = items.join(split_scopes, "scope", "left").select(
            *items.columns, hash_bucket.alias("shard")
        )
        similarity_shards = _shard_by_similarity(
            items.join(split_scopes, "scope", "left_semi"), rows_per_shard
        )
        return cls(
            hash_shards.unionByName(similarity_shards), split_scopes.select("scope")
        )


def for_each_shard(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table], list],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each `key` group. Group size must be bounded, and `func` must return the columns of `schema`."""
    spark = rows.sparkSession
    arrow_schema = to_arrow_schema(schema)
    ship_package(spark)
    shards = rows.repartition(task_count(spark), *key).groupBy(*key)
    return shards.applyInArrow(
        lambda shard: pa.table(func(shard), schema=arrow_schema), schema
    )


class WordIndex:
    """An inverted index of the first `n_indexed` word sets of a shard."""

    def __init__(self, word_sets: pa.ChunkedArray, n_indexed: int) -> None:
        sets = word_sets.combine_chunks()
        words = sets.flatten().dictionary_encode()
        sizes = sets.value_lengths().to_numpy()
        codes = words.indices.to_numpy()
        self._codes = codes
        self._starts = np.concatenate([[0], sizes.cumsum()])
        self._sizes, self._n_indexed = sizes, n_indexed
        indexed_codes = codes[: self._starts[n_indexed]]
        self._holders = np.repeat(np.arange(n_indexed), sizes[:n_indexed])[
            indexed_codes.argsort(kind="stable")
        ]
        self._n_holders = np.bincount(indexed_codes, minlength=len(words.dictionary))
        self._holders_end = self._n_holders.cumsum()

    def similarities(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the shard's row indices with their Jaccard similarity to each indexed row.

        Similarity is 0 if either word set is empty. Only pairs that share a word are counted.
        """
        rows = np.arange(len(self._sizes))
        match_offsets = np.append(0, self._n_holders[self._codes].cumsum())[
            self._starts[rows]
        ]
        batch_ids = (match_offsets + rows * self._n_indexed) // _NUMBERS_PER_STEP
        for batch in np.split(rows, np.flatnonzero(np.diff(batch_ids)) + 1):
            overlaps = self._shared_words(batch)
            yield batch, overlaps / (
                np.maximum(self._sizes[batch, None], 1)
                + self._sizes[: self._n_indexed]
                - overlaps
            )

    def best_matches(self, k: int) -> Iterator[tuple[int, int, float]]:
        """Yield (query row, indexed row, Jaccard similarity) for the top `k` matches of each non-indexed row.

        A match must share a word, and ties go to the lowest row index. Among sets of equal size, similarity increases
        with overlap, so each pair needs only a small integer count and similarities are computed once per set size.
        """
        size_order = self._sizes[: self._n_indexed].argsort(kind="stable")
        sizes, starts = np.unique(self._sizes[size_order], return_index=True)
        size_buckets = list(
            zip(
                sizes.tolist(), starts.tolist(), [*starts[1:].tolist(), self._n_indexed]
            )
        )
        for row, n_words, overlaps in self._overlaps(size_order):
            max_overlaps = np.maximum.reduceat(overlaps, starts)
            max_scores = max_overlaps / (max(n_words, 1) + sizes - max_overlaps)
            threshold = np.sort(max_scores).item(-k) if len(max_scores) >= k else 0
            matches = []
            for bucket_idx in (
                (max_scores >= threshold if threshold else max_scores)
                .nonzero()[0]
                .tolist()
            ):
                size, start, end = size_buckets[bucket_idx]
                counts = overlaps[start:end]
                for _ in range(k):
                    best_idx = counts.argmax()
                    score = counts.item(best_idx) / (
                        n_words + size - counts.item(best_idx)
                    )
                    if not score or score < threshold:
                        break
                    matches.append((-score, size_order.item(start + best_idx)))
                    counts[best_idx] = 0
            yield from (
                (row, match, -neg_score) for neg_score, match in sorted(matches)[:k]
            )

    def _overlaps(self, order: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each non-indexed row, its set size, and its overlap counts with the indexed rows in `order`."""
        postings = order.argsort()[self._holders]
        ends = self._holders_end
        starts = ends - self._n_holders
        indicators = {
            code: np.zeros(self._n_indexed, np.uint8) for code in self._common_words()
        }
        for code, indicator in indicators.items():
            indicator[postings[starts[code] : ends[code]]] = 1
        for row in range(self._n_indexed, len(self._sizes)):
            codes = self._codes[self._starts[row] : self._starts[row + 1]].tolist()
            overlaps = np.zeros(self._n_indexed, np.min_scalar_type(len(codes)))
            for code in codes:
                if code in indicators:
                    overlaps += indicators[code]
                elif self._n_holders[code]:
                    overlaps[postings[starts[code] : ends[code]]] += 1
            yield row, len(codes), overlaps

    def _common_words(self) -> list[int]:
        """Return the codes of words frequent enough for a dense indicator array, within the `_FLAG_BYTES` budget."""
        query_counts = np.bincount(
            self._codes[self._starts[self._n_indexed] :], minlength=len(self._n_holders)
        )
        frequent_codes = np.flatnonzero(
            (query_counts > 1)
            & (self._n_holders * _ROWS_PER_POSTING >= self._n_indexed)
        )
        ranked_codes = frequent_codes[
            np.argsort(-query_counts[frequent_codes] * self._n_holders[frequent_codes])
        ]
        return ranked_codes[: _FLAG_BYTES // self._n_indexed].tolist()

    def _shared_words(self, rows: np.ndarray) -> np.ndarray:
        codes = self._codes[self._starts[rows[0]] : self._starts[rows[-1] + 1]]
        counts = self._n_holders[codes]
        postings = self._holders[
            np.repeat(self._holders_end[codes] - counts.cumsum(), counts)
            + np.arange(counts.sum())
        ]
        row_offsets = np.repeat(
            np.repeat(np.arange(len(rows)) * self._n_indexed, self._sizes[rows]), counts
        )
        return np.bincount(
            row_offsets + postings, minlength=len(rows) * self._n_indexed
        ).reshape(len(rows), -1)


def _shard_by_similarity(items: DataFrame, rows_per_shard: int) -> DataFrame:
    hashes = sort_array(transform("words", lambda word: xxhash64("seed", word)))
    sort_keys = materialize(
        items.withColumn("ordering", explode(sequence(lit(1), lit(ORDERINGS))))
        .withColumn("seed", xxhash64("scope", "ordering"))
        .select("node", "ordering", F.slice(hashes, 1, _HASHES_PER_KEY).alias("lowest"))
    )
    # Use the first hash as the leading sort key because Spark sorts much faster by a number than by an array.
    ordered, _ = number_rows(
        sort_keys, [get("lowest", 0), "lowest", xxhash64("node", "ordering")]
    )
    shard = -(floor(col("row_no") / rows_per_shard) * ORDERINGS + col("ordering"))
    return items.join(
        ordered.select("node", shard.alias("shard")).hint("merge"), "node"
    )

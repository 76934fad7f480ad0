"""Exact deduplication that uses a Bloom filter to shuffle only candidate duplicates.

The first pass inserts the hash of every text into a counting Bloom filter and keeps the bits that were set more
than once. The second pass probes those bits. A duplicated text always has all of its bits set, so a row with an
unset bit is unique and skips the shuffle. Everything runs as built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    col,
    conv,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from gripewatch.llm.documents import (
    lower_ascii,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.operators.joins import salted_join
from gripewatch.runtime.scratch import materialize

BITS_PER_ROW = 64
BITS_PER_HASH = 3
MAX_BROADCAST_WORDS = 1 << 22

_LANE_BITS = 63 // BITS_PER_HASH
_LANE_STARTS = range(0, BITS_PER_HASH * _LANE_BITS, _LANE_BITS)


def mark_exact_copies(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every document.

    Texts are duplicates if they are identical after lowercasing A-Z; null and empty texts are equal. Exactly one
    row per group is `kept`: the one with the largest `doc_id`, with null ids ranked lowest. Identical rows each
    count towards `group_size`, and at most one of them is kept. See `documents` for the other edge cases.
    """
    hashed = alias_passthrough_columns(docs).withColumn(
        "digest", sha2(lower_ascii(text_or_empty()), 256)
    )
    probed = RepeatFilter.of(hashed, max_broadcast_words).probe(hashed)
    unique_docs = probed.filter(~col("maybe_repeated")).withColumns(
        {"keep_id": col("doc_id"), "n": lit(1).cast("long"), "kept": lit(True)}
    )
    marked_docs = unique_docs.unionByName(
        _choose_canonical_rows(probed.filter("maybe_repeated"))
    )
    return restore_columns_with_results(
        marked_docs,
        docs,
        keep_id=col("keep_id"),
        group_size=col("n"),
        kept=col("kept"),
        text_sha256=col("digest"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_copies` marks as `kept`, with only the input columns."""
    return restore_columns_with_results(
        mark_exact_copies(alias_passthrough_columns(docs)).filter("kept"), docs
    )


@dataclass(frozen=True)
class RepeatFilter:
    """A blocked Bloom filter of duplicate hexadecimal `digest` values. Each digest maps to bits in a single word.

    The filter has `n_words` 64-bit words. `words` stores the non-zero ones as `word` (index) and `bits` (value).
    """

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, max_words: int = MAX_BROADCAST_WORDS) -> "RepeatFilter":
        """Build a filter of the bits set more than once. Partial aggregation avoids skew from frequent texts.

        A filter with more than `max_words` non-zero words is folded down to that size. This raises the false
        positive rate but introduces no false negatives.
        """
        n_words = max(1, df.count() * BITS_PER_ROW // 64)
        if n_words > max_words:
            n_words += -n_words % max_words
        masks = df.select(_word(n_words).alias("word"), _bloom_mask().alias("mask"))
        words = materialize(
            masks.groupBy("word")
            .agg(_collision_bits("mask").alias("bits"))
            .filter(col("bits") != 0)
        )
        if words.count() <= max_words:
            return cls(words, n_words)
        folded_words = words.groupBy((col("word") % max_words).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialize(folded_words), max_words)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add the `maybe_repeated` flag, broadcasting the filter to avoid a shuffle."""
        joined = df.withColumn("word", _word(self.n_words)).join(
            broadcast(self.words), "word", "left"
        )
        all_bits_set = col("bits").bitwiseAND(_bloom_mask()).eqNullSafe(_bloom_mask())
        return joined.withColumn("maybe_repeated", all_bits_set).drop("word", "bits")


def _choose_canonical_rows(candidates: DataFrame) -> DataFrame:
    # The row id breaks ties between identical rows. Materialize it so that a recomputed task cannot change it.
    rank_key = struct(
        "doc_id",
        xxhash64(text_or_empty()).alias("spelling"),
        monotonically_increasing_id().alias("row"),
    )
    candidates = materialize(candidates.withColumn("claim", rank_key))
    groups = materialize(
        candidates.groupBy("digest").agg(
            count("*").alias("n"), F.max("claim").alias("best")
        )
    )
    joined = salted_join(candidates, groups, "digest", sizes=groups, spread_by="claim")
    return joined.withColumns(
        {"keep_id": col("best.doc_id"), "kept": col("claim.row") == col("best.row")}
    ).drop("claim", "best")


def _collision_bits(mask_col: str) -> Column:
    """Aggregate a group's masks into a superset of the bits set in two or more of them.

    Every mask has one bit per lane, and XOR parity identifies the bits set an even number of times. If counting
    those twice accounts for all masks, they are the lane's only collisions. Otherwise keep all of its set bits.
    """
    lanes = []
    for lane_start in _LANE_STARTS:
        set_bits = bit_or(mask_col).bitwiseAND((2**_LANE_BITS - 1) << lane_start)
        even_count_bits = set_bits.bitwiseAND(bitwise_not(bit_xor(mask_col)))
        lanes.append(
            when(
                count("*") == bit_count(set_bits) + bit_count(even_count_bits),
                even_count_bits,
            ).otherwise(set_bits)
        )
    return sum(lanes)


def _word(n_words: int) -> Column:
    return _digest_slice_to_long(1, 15) % n_words


def _bloom_mask() -> Column:
    bit_positions = (
        lane_start + _digest_slice_to_long(16 + 4 * lane, 4) % _LANE_BITS
        for lane, lane_start in enumerate(_LANE_STARTS)
    )
    return sum(
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    )


def _digest_slice_to_long(start: int, length: int) -> Column:
    return conv(substring("digest", start, length), 16, 10).cast("long")

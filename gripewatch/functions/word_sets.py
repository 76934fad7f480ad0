"""Jaccard similarity of word sets, with fixed-size sketches for pruning candidate pairs.

A sketch is a bitmap in which each word sets one bit. A bit set on only one side implies a word unique to that side,
which gives an upper bound on the intersection size (based on Sandes, Teodoro and Melo, 2020).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    when,
)

_SKETCH_LONGS = 4
_BIT_COLUMNS = tuple(f"bits_{segment}" for segment in range(_SKETCH_LONGS))
SKETCH_COLUMNS = ("n_words", *_BIT_COLUMNS)


def similarity(left_words: Column, right_words: Column) -> Column:
    """Compute the Jaccard similarity of two word sets."""
    overlap = size(array_intersect(left_words, right_words))
    return overlap / (size(left_words) + size(right_words) - overlap)


def build_sketch(words: Column) -> dict[str, Column]:
    """Build the `SKETCH_COLUMNS` expressions for a word set: its size and its bitmap."""

    def build_segment(segment: int) -> Column:
        def set_bit(bits: Column, word: Column) -> Column:
            mask = call_function(
                "shiftleft", lit(1).cast("long"), shiftright(F.hash(word), 8)
            )
            return when(
                pmod(F.hash(word), lit(_SKETCH_LONGS)) == segment, bits.bitwiseOR(mask)
            ).otherwise(bits)

        return aggregate(words, lit(0).cast("long"), set_bit)

    return {
        "n_words": size(words),
        **{name: build_segment(segment) for segment, name in enumerate(_BIT_COLUMNS)},
    }


def aggregate_sketches() -> list[Column]:
    """Return aggregations for a group of sketches: min and max set size, and bitwise AND and OR of the bitmaps."""
    return [
        F.min("n_words").alias("least_n_words"),
        F.max("n_words").alias("most_n_words"),
        *(bit_and(name).alias(f"least_{name}") for name in _BIT_COLUMNS),
        *(bit_or(name).alias(f"most_{name}") for name in _BIT_COLUMNS),
    ]


def similarity_bound(left_alias: str, right_alias: str) -> Column:
    """Compute an upper bound on `similarity` from the sketches on both sides of a join."""
    return _similarity_upper_bound(
        f"{left_alias}.", f"{right_alias}.", f"{right_alias}."
    )


def group_similarity_bound(probe_alias: str, group_alias: str) -> Column:
    """Compute an upper bound on a set's `similarity` to any member of a group summarized by `aggregate_sketches`."""
    return _similarity_upper_bound(
        f"{probe_alias}.", f"{group_alias}.least_", f"{group_alias}.most_"
    )


def _similarity_upper_bound(
    probe_prefix: str, min_prefix: str, max_prefix: str
) -> Column:
    def count_left_only_bits(left: str, right: str) -> Column:
        return sum(
            bit_count(col(left + name).bitwiseAND(bitwise_not(right + name)))
            for name in _BIT_COLUMNS
        )

    probe_size, min_size, max_size = (
        col(f"{prefix}n_words") for prefix in (probe_prefix, min_prefix, max_prefix)
    )
    max_overlap = probe_size - count_left_only_bits(probe_prefix, max_prefix)
    min_unmatched = count_left_only_bits(min_prefix, probe_prefix)
    best_size = greatest(min_size, least(max_size, max_overlap + min_unmatched))
    overlap = least(max_overlap, best_size - min_unmatched)
    return overlap / (probe_size + best_size - overlap)

"""Join utilities for incremental updates to large keyed tables and for skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from gripewatch.operators.small_tables import BROADCAST_ROWS
from gripewatch.runtime.scratch import materialize

MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
ROWS_PER_SALT = 10_000


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` upserted by `keys`. `updates` must have one row per key."""
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], n_words: int = BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key is definitely not in `other` and possible matches.

    Only a Bloom filter of at most `n_words` words is broadcast, in which each key sets three bits of one word.
    The false positive rate grows with the number of keys per word, but there are no false negatives.
    """
    word_index = pmod(xxhash64(*keys), lit(n_words))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), shiftright(F.hash(*keys), n))
        for n in (0, 6, 12)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = materialize(
        other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(~might_contain).select(*df.columns), probed.filter(
        might_contain
    ).select(*df.columns)


def lookup_by_key(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the matching `existing` row to each incoming row as the struct `output_col`, or null if none matches.

    `existing` is first semi-joined to the incoming keys. When there are few keys, Spark broadcasts them, so
    the large table is scanned but never shuffled.
    """
    matched = existing.join(incoming.select(*keys), list(keys), "left_semi")
    return incoming.join(
        matched.select(*keys, struct(*existing.columns).alias(output_col)),
        list(keys),
        "left",
    )


def add_to_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated rows of `totals` for the keys in `increments`, summing every non-key column."""
    affected = totals.join(increments.select(*keys), list(keys), "left_semi")
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in keys)
    return (
        affected.unionByName(increments.select(*totals.columns))
        .groupBy(*keys)
        .agg(*sums)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    sizes: DataFrame | None = None,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join `df` to `lookup` on `key`, salting hot keys to mitigate skew.

    `sizes` holds the row count `n` for each key; if omitted, it is computed with an extra scan of `df`.
    Rows with a hot key are salted by a hash of `spread_by`, and the matching `lookup` rows are replicated for
    each salt. Only the hot keys are broadcast, capped at `MAX_HOT_KEYS`; any key beyond the cap accounts for
    too small a fraction of the rows to matter and is joined unsalted.
    """
    if sizes is None:
        sizes = df.groupBy(key).agg(count("*").alias("n"))
    hot_keys = broadcast(
        sizes.filter(col("n") > rows_per_salt)
        .orderBy(desc("n"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key, least(ceil(col("n") / rows_per_salt), lit(MAX_SALTS)).alias("_salts")
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )

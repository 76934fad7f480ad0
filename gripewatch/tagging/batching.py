"""Group items into batches, one per model call."""

import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    least,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from gripewatch.functions.text import null_to_empty
from gripewatch.operators.numbering import number_rows
from gripewatch.runtime.session import ship_package, task_count

BATCH_SIZE = 10
TEXT_BUDGET = 1500

# Each slice of the input is batched independently, so each may end with a partial batch.
_BATCHES_PER_SLICE = 100


def assign_batches(
    df: DataFrame, batch_size: int = BATCH_SIZE, order_col: str = "feed_seq"
) -> DataFrame:
    """Assign rows to consecutive batches ordered by the unique column `order_col`. Only the last may be partial.

    Adds zero-based `batch_no` and `pos` columns, and the batch size `n_items`.
    """
    _validate_batch_size(batch_size)
    numbered, n_rows = number_rows(df, [order_col])
    pos = col("row_no") % batch_size
    batch_columns = {
        "batch_no": expr(f"row_no div {batch_size}"),
        "pos": pos.cast("int"),
        "n_items": least(lit(batch_size), n_rows - col("row_no") + pos).cast("int"),
    }
    return numbered.withColumns(batch_columns).drop("row_no")


def assign_unordered_batches(
    df: DataFrame, key_col: str, n_rows: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch `n_rows` rows in arbitrary order, using a single shuffle and no global row numbering.

    Adds `slice_no`, `batch_no` and `pos`. Grouping by the first two downstream needs no additional shuffle.
    """
    _validate_batch_size(batch_size)
    n_slices = math.ceil(n_rows / (batch_size * _BATCHES_PER_SLICE)) or 1
    row_no = row_number().over(Window.partitionBy("slice_no").orderBy(key_col)) - 1
    return (
        df.withColumn("slice_no", pmod(xxhash64(key_col), lit(n_slices)))
        .withColumn("row_no", row_no)
        .withColumn(
            "batch_no", expr(f"row_no div {batch_size}") * n_slices + col("slice_no")
        )
        .withColumn("pos", col("row_no") % batch_size)
        .drop("row_no")
    )


def batch_by_text_budget(
    feed: DataFrame, batch_size: int = BATCH_SIZE, budget: int = TEXT_BUDGET
) -> DataFrame:
    """Batch the feed within item and character limits. A text over `budget` gets its own batch and is not truncated.

    Only text lengths are shuffled. Each task packs its range partition in feed order and uses each batch's
    first `feed_seq` as its `batch_no`.
    """
    _validate_batch_size(batch_size)
    spark = feed.sparkSession
    ship_package(spark)
    n_partitions = min(
        task_count(spark), feed.count() // (batch_size * _BATCHES_PER_SLICE) + 1
    )
    text_lengths = feed.select(
        "feed_seq", length(null_to_empty("raw_text")).cast("long").alias("n_chars")
    )
    return (
        text_lengths.repartitionByRange(n_partitions, "feed_seq")
        .sortWithinPartitions("feed_seq")
        .mapInPandas(
            partial(_pack_batches, batch_size, budget),
            "feed_seq long, n_chars long, batch_no long, pos int",
        )
    )


def _pack_batches(
    batch_size: int, budget: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    batch_no = None
    n_items = batch_size
    batch_chars = 0
    for frame in frames:
        batch_numbers, positions = [], []
        for feed_seq, n_chars in zip(
            frame["feed_seq"].tolist(), frame["n_chars"].tolist()
        ):
            if n_items == batch_size or batch_chars + n_chars > budget:
                batch_no, n_items, batch_chars = feed_seq, 0, 0
            batch_numbers.append(batch_no)
            positions.append(n_items)
            n_items = n_items + 1
            batch_chars = batch_chars + n_chars
        yield frame.assign(batch_no=batch_numbers, pos=positions)


def _validate_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"A batch must hold at least one item, got {batch_size}.")

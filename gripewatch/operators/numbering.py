"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from gripewatch.operators.small_tables import broadcast_if_small, small_table
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import LONG, schema_of


class NumberedRows(NamedTuple):
    """Rows with a consecutive, zero-based `row_no`, and their total count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Assign global row numbers sorted by `order_by`, which should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_blocks(sorted_df, spark_partition_id())


def number_blocks(df: DataFrame, block_id: Column) -> NumberedRows:
    """Number rows that are already sorted within blocks, such as files or sorted partitions.

    Blocks are ordered by `block_id`, and each must be contiguous within a single partition.
    Positions are materialized first, so task recomputation cannot make them inconsistent with the block sizes.
    Only one summary row per block is collected to the driver.
    """
    indexed = materialize(
        df.withColumns({"_block": block_id, "_position": monotonically_increasing_id()})
    )
    return _apply_block_offsets(
        indexed, indexed.groupBy("_block").agg(F.min("_position"), count("*"))
    )


def number_ranges(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str
) -> NumberedRows:
    """Assign each row a range of `size_col` consecutive numbers, sorted by `order_by`. `row_no` is the range start."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_block").orderBy(*order_by)
    ) - col(size_col)
    block_stats = partitioned.groupBy("_block").agg(lit(0), F.sum(size_col))
    return _apply_block_offsets(
        partitioned.withColumn("_position", local_offset), block_stats
    )


def _apply_block_offsets(df: DataFrame, block_stats: DataFrame) -> NumberedRows:
    """Convert positions to global row numbers. `block_stats` holds each block's id, first position and size."""
    offsets, total = [], 0
    for block_id, first_position, size in sorted(block_stats.collect()):
        offsets.append({"_block": block_id, "_shift": total - first_position})
        total += size
    schema = schema_of(_block=df.schema["_block"].dataType, _shift=LONG)
    lookup = broadcast_if_small(
        small_table(df.sparkSession, offsets, schema), len(offsets)
    )
    numbered = df.join(lookup, "_block").withColumn(
        "row_no", col("_position") + col("_shift")
    )
    return NumberedRows(numbered.drop("_block", "_position", "_shift"), total)

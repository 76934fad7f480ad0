"""Latest-record and top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by`. Partially aggregates before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(payload, order_by).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their one-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)

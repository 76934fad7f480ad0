"""Helpers to create, collect and broadcast small tables, such as settings and per-task totals."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 10_000
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20


def collect_small(df: DataFrame, name: str, limit: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a small table to the driver, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {name}.")
    return rows


def broadcast_if_small(
    df: DataFrame, n_rows: int, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `limit`, otherwise allow a shuffle join. Assumes narrow rows."""
    return broadcast(df) if n_rows <= limit else df


def broadcast_if_small_bytes(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the total size `n_bytes` is at most `BROADCAST_BYTES`. Suits rows of any width."""
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with `rows` embedded in the query plan, so reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )

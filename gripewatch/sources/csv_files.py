"""Write and read CSV exports with headers, using a dialect that round-trips arbitrary text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from gripewatch.functions.times import TIME_FORMAT
from gripewatch.operators.numbering import number_blocks
from gripewatch.runtime import files
from gripewatch.runtime.session import task_count

DIALECT = {
    "header": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to NUL, so NUL characters next to a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}
# Spark reads any field equal to `nullValue` as null, so use Unicode noncharacters to avoid matching real data.
_NULL_SENTINEL = "\ufdd0null\ufdd0"
# Part numbers are padded to five digits, so file names sort in partition order only up to this limit.
_MAX_FILES = 100_000


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> int:
    """Overwrite `path` with CSV sorted by `order_by` within and across files, and return the row count.

    Each file has a header. Nulls become empty fields, empty strings `""`, and timestamps are truncated to seconds.
    """
    files.require_replaceable(df.sparkSession, path)
    exceeds_limit = task_count(df.sparkSession) > _MAX_FILES
    partitioned_df = (
        df.repartitionByRange(_MAX_FILES, *order_by)
        if exceeds_limit
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by).select(
        *(columns or ["*"])
    )
    observation = Observation()
    sorted_df.observe(observation, count("*").alias("rows")).write.mode(
        "overwrite"
    ).options(**DIALECT).csv(path)
    files.write(df.sparkSession, f"{path}/{files.EXPORT_MARKER}", b"")
    return observation.get["rows"]


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory written by `write_csv` or one of its part files."""
    parent, _, name = path.rpartition("/")
    return files.exists(
        spark, f"{parent if name.startswith('part-') else path}/{files.EXPORT_MARKER}"
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export, preserving nulls and adding a 1-based `record_no` across all files.

    Fails on malformed records or a header that does not match `schema`.
    """
    read_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
    }
    df = spark.read.schema(schema).options(**DIALECT, **read_options).csv(path)
    numbered_df, _ = number_blocks(df, col("_metadata.file_name"))
    return numbered_df.select((col("row_no") + 1).alias("record_no"), *schema.names)

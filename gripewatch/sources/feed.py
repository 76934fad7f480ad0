"""Read and validate raw or tagged feedback from Parquet or CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode, size, struct, when
from pyspark.sql.types import StructType

from gripewatch.functions.times import parse_time
from gripewatch.operators.ranking import latest_per_key
from gripewatch.operators.small_tables import collect_small
from gripewatch.runtime import files
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import (
    FEEDBACK_COLUMNS,
    HAND_LABEL_COLUMNS,
    LABEL_COLUMNS,
    RAW_FEEDBACK,
    TAG_COLUMNS,
    TAGGED_FEEDBACK,
)
from gripewatch.sources.csv_files import is_export
from gripewatch.sources.csv_records import field, list_files, read_records

# Hand label columns have a leading underscore in CSV files.
CSV_NAMES = {name: f"_{name}" for name in HAND_LABEL_COLUMNS.values()}

REQUIRED_TO_LOAD = (*FEEDBACK_COLUMNS, *LABEL_COLUMNS)
INVALID_TIME_REASON = "bad_created_at"


def read_feed(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read the untagged feed from a DataFrame or a Parquet or CSV path. For CSV, `feed_seq` defaults to row order."""
    feed = _read(spark, source, RAW_FEEDBACK, FEEDBACK_COLUMNS, "feed_seq")
    return feed.withColumnsRenamed(
        {csv_name: name for name, csv_name in CSV_NAMES.items()}
    )


def read_tagged(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read tagged rows from a DataFrame or a Parquet or CSV path. For CSV, `load_seq` defaults to row order."""
    return _read(
        spark, source, TAGGED_FEEDBACK, (*FEEDBACK_COLUMNS, *TAG_COLUMNS), "load_seq"
    )


def rejection_reason(required: Sequence[str] = FEEDBACK_COLUMNS) -> Column:
    """Return the first failed check (`null_<column>` or `INVALID_TIME_REASON`), or null. Empty strings are valid."""
    null_checks = (when(col(name).isNull(), f"null_{name}") for name in required)
    return coalesce(
        *null_checks, when(parse_time("created_at").isNull(), INVALID_TIME_REASON)
    )


def valid_rows(df: DataFrame, required: Sequence[str] = FEEDBACK_COLUMNS) -> DataFrame:
    """Return rows with non-null `required` columns and a valid `created_at`, parsed as a timestamp."""
    return df.filter(rejection_reason(required).isNull()).withColumn(
        "created_at", parse_time("created_at")
    )


def rejected_rows(
    df: DataFrame, required: Sequence[str] = FEEDBACK_COLUMNS
) -> DataFrame:
    """Return the rows that `valid_rows` filters out, unchanged except for an added `reason` column."""
    return df.withColumn("reason", rejection_reason(required)).filter(
        col("reason").isNotNull()
    )


def latest_versions(
    df: DataFrame, *columns: str, sequence: str = "feed_seq"
) -> DataFrame:
    """Return `sequence` and `columns` from the latest row for each non-null `review_id`."""
    keyed = df.filter(col("review_id").isNotNull()).select(
        "review_id", sequence, *columns
    )
    return latest_per_key(keyed, ["review_id"], sequence)


def _read(
    spark: SparkSession,
    source: str | DataFrame,
    schema: StructType,
    required: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Read `source` and cast its columns to the types in `schema`, matching by name. Extra columns are unchanged."""
    if isinstance(source, DataFrame):
        df = source
    elif ".csv" in (files.first_data_file(spark, source) or "").lower():
        df = _read_csv(spark, source, sequence)
    else:
        df = spark.read.parquet(source)
    missing = [name for name in (sequence, *required) if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks {', '.join(missing)}.")
    columns_to_cast = (column for column in schema if column.name in df.columns)
    return df.withColumns(
        {
            column.name: col(column.name).try_cast(column.dataType)
            for column in columns_to_cast
        }
    )


def _read_csv(spark: SparkSession, path: str, sequence: str) -> DataFrame:
    """Read CSV files, treating fields missing from a record or file as null and empty fields as empty strings.

    Only this library's own exports distinguish nulls from empty strings, and they round-trip unchanged.
    """
    records = read_records(path, materialize(list_files(spark, path))).rows
    _raise_on_corrupt_records(records)
    header_columns = records.filter("is_header").select(posexplode("header")).distinct()
    column_names = dict.fromkeys(
        name for _, name in sorted(collect_small(header_columns, "CSV columns"))
    )
    sequence_columns = (
        [] if sequence in column_names else [col("row_no").alias(sequence)]
    )
    preserves_nulls = is_export(spark, path)
    value_columns = (
        field(name, bare_is_null=preserves_nulls).alias(name) for name in column_names
    )
    return materialize(
        records.filter(~col("is_header")).select(*sequence_columns, *value_columns)
    )


def _raise_on_corrupt_records(records: DataFrame) -> None:
    """Raise if a corrupt record would cause data loss. Landing ingestion quarantines such records instead."""
    corrupt_records = records.filter(~col("whole") | (size("fields") > size("header")))
    if not (
        first_corrupt := corrupt_records.agg(
            F.min(struct("whole", "file_name"))
        ).first()[0]
    ):
        return
    if not first_corrupt.whole:
        raise ValueError(
            f"A quote in {first_corrupt.file_name} is never closed, which hides the records after it."
        )
    raise ValueError(
        f"A record in {first_corrupt.file_name} has more fields than its header; is a comma not quoted?"
    )

"""Ingest a landing folder of CSV exports into a typed table and quarantine invalid records."""

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, concat, lit, sha2, size, when
from pyspark.sql.types import StructType

from gripewatch.functions.times import parse_time
from gripewatch.runtime import files
from gripewatch.runtime.scratch import materialize, scope
from gripewatch.runtime.session import run_together, ship_package
from gripewatch.schemas import FEEDBACK, FEEDBACK_COLUMNS, LONG, STRING, schema_of
from gripewatch.sources.batch_table import BatchPartitionedTable
from gripewatch.sources.csv_records import (
    LARGE_FILE_BYTES,
    field,
    list_files,
    read_records,
)
from gripewatch.sources.feed import rejection_reason

ACCEPTED = StructType([*schema_of(feed_seq=LONG, file_name=STRING), *FEEDBACK])
QUARANTINE = schema_of(file_name=STRING, record=STRING, reason=STRING)
FILES_READ = schema_of(file=STRING)

_SAFE_FILE_NAME_PATTERN = r"\A[^\W_][\w.-]{0,200}\.csv\z"


class LandingIngest:
    """Maintains the `accepted` table (a feed ready for tagging) and the `quarantine` table under `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.accepted = BatchPartitionedTable(spark, f"{location}/accepted", ACCEPTED)
        self.quarantine = BatchPartitionedTable(
            spark, f"{location}/quarantine", QUARANTINE
        )
        self._files_read = BatchPartitionedTable(
            spark, f"{location}/files_read", FILES_READ
        )
        self._progress = f"{location}/_progress.json"

    def run(self, landing_folder: str, large_file_bytes: int = LARGE_FILE_BYTES) -> int:
        """Incrementally ingest new files and return the number of files processed.

        A run commits by publishing its progress as the last step. If it stops before that, the next run reuses the
        batch ID and overwrites its output. `feed_seq` numbers records across all runs.
        """
        with scope(self._spark):
            return self._ingest(landing_folder, large_file_bytes)

    def _ingest(self, landing_folder: str, large_file_bytes: int) -> int:
        batch_id, next_seq = self._read_progress()
        all_files = list_files(self._spark, landing_folder)
        new_files = materialize(
            all_files.join(self._files_read.read(before=batch_id), "file", "left_anti")
        )
        if not (n_files := new_files.count()):
            return 0
        numbered, n_records = read_records(landing_folder, new_files, large_file_bytes)
        records = _validate_records(numbered)
        is_valid = col("reason").isNull()
        typed_columns = {
            "feed_seq": col("row_no") + next_seq,
            "created_at": parse_time("created_at"),
        }
        writes = {
            "accepted": partial(
                self.accepted.write,
                records.filter(is_valid).withColumns(typed_columns),
                batch_id,
            ),
            "quarantine": partial(
                self.quarantine.write, records.filter(~is_valid), batch_id
            ),
            "files": partial(self._files_read.write, new_files, batch_id),
        }
        run_together(self._spark, writes)
        progress = {"batches": batch_id + 1, "records": next_seq + n_records}
        files.publish(
            self._spark, self._progress, json.dumps(progress).encode(), replace=True
        )
        return n_files

    def _read_progress(self) -> tuple[int, int]:
        if not files.exists(self._spark, self._progress):
            return 0, 0
        progress = json.loads(files.read_text(self._spark, self._progress))
        return progress["batches"], progress["records"]


def unpack_archive(archive: DataFrame, folder: str) -> DataFrame:
    """Write each (`file_name`, `csv_text`) row of `archive` to a file in `folder` from the executors.

    Names that could allow path traversal, or that Spark would treat as hidden or compressed, are replaced by their
    hash. Returns the new `file_name` and the `original_name` of each renamed file.
    """
    spark = archive.sparkSession
    name = col("original_name")
    safe_name = when(name.rlike(_SAFE_FILE_NAME_PATTERN), name).otherwise(
        concat(sha2(name, 256), lit(".csv"))
    )
    sanitized = archive.withColumnRenamed("file_name", "original_name").withColumn(
        "file_name", safe_name
    )
    ship_package(spark)
    files.make_folder(spark, folder)
    write_partition = partial(_write_files, files.to_arrow_uri(spark, folder))
    written_files = sanitized.mapInArrow(
        write_partition, "file_name string, original_name string"
    )
    return materialize(written_files.filter(col("file_name") != name))


def _validate_records(records: DataFrame) -> DataFrame:
    """Add the feedback columns and a rejection `reason`, which is null for valid records."""
    reason = (
        when(~col("whole"), "broken_quoting")
        .when(
            size(array_except(lit(list(FEEDBACK_COLUMNS)), "header")) > 0,
            "missing_column",
        )
        .when(size("fields") != size("header"), "field_count")
        .otherwise(rejection_reason(required=()))
    )
    parsed = records.filter(~col("is_header")).withColumns(
        {name: field(name) for name in FEEDBACK_COLUMNS}
    )
    return parsed.withColumn("reason", reason)


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
            with file_system.open_output_stream(
                f"{folder}/{name}", compression=None
            ) as stream:
                stream.write(text.as_buffer())
        yield batch.select(["file_name", "original_name"])

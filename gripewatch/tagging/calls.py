"""Call the model and persist every attempt to a log before any downstream processing.

Calls cost money and Spark may recompute any stage, so calls run in a single job whose tasks periodically commit
small log files. Downstream steps read the persisted log and are safe to rerun.
"""

import logging
import shutil
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby, islice
from tempfile import SpooledTemporaryFile
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from gripewatch.operators.small_tables import empty_table
from gripewatch.runtime import files
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package, temporary_settings
from gripewatch.schemas import BINARY, INT, LONG, MODEL_CALLS, STRING, schema_of
from gripewatch.tagging.clients import (
    Client,
    ClientFactory,
    CredentialsError,
    Request,
    ServiceError,
)

OK_STATUS = 200

# The log schema extends the standard model calls schema, so the quality jobs can read it directly.
_CALL_METADATA_SCHEMA = schema_of(
    batch_no=LONG, attempt=INT, error=STRING, item_keys=ArrayType(BINARY)
)
CALL_LOG = StructType([*MODEL_CALLS, *_CALL_METADATA_SCHEMA])

# A call id is the call's timestamp in microseconds followed by this many low bits of the task's partition id.
_TASK_BITS = 10

# Each request takes kilobytes, so keep Arrow batches small and convert them to Python objects in even smaller chunks.
_SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
_ROWS_PER_CHUNK = 100

# Buffered attempts spill to the task's local disk above this size.
_MAX_BUFFER_BYTES = 1 << 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallPolicy:
    """Rate limiting, retry and checkpoint settings for model calls.

    At most `concurrency` tasks make calls at once. Each pauses after every call, doubles the pause after each failure
    of the same batch (exponential backoff), and skips a batch after `max_attempts`. Attempts are persisted
    every `calls_per_save` batches, which bounds the paid work lost when a task fails or the job is interrupted.
    """

    concurrency: int = 8
    pause_seconds: float = 0.2
    max_attempts: int = 3
    calls_per_save: int = 250

    def __post_init__(self) -> None:
        if (
            min(self.concurrency, self.max_attempts, self.calls_per_save) < 1
            or self.pause_seconds < 0
        ):
            raise ValueError(
                f"Counts must be positive and the pause not negative, got {self}."
            )

    @classmethod
    def unthrottled(cls, spark: SparkSession) -> "CallPolicy":
        """Return a policy for in-process clients, with one task per core and no pauses."""
        return cls(
            concurrency=spark.sparkContext.defaultParallelism,
            pause_seconds=0,
            calls_per_save=5_000,
        )

    def deal(self, batches: DataFrame, n_batches: int) -> DataFrame:
        """Repartition roughly `n_batches` batches across tasks, sorted so that a retried task sees the same order."""
        return batches.repartition(
            min(self.concurrency, n_batches), "batch_no"
        ).sortWithinPartitions("batch_no")


@dataclass(frozen=True)
class CallLog:
    """An append-only Parquet table with one row per attempt."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the log folder exists."""
        return files.exists(self.spark, self.path)

    def read(self, about: DataFrame | None = None) -> DataFrame:
        """Return the logged attempts, optionally filtered to those containing an `item_key` found in `about`."""
        if not self.exists():
            return empty_table(self.spark, CALL_LOG)
        attempts = self.spark.read.schema(CALL_LOG).parquet(self.path)
        if about is None:
            return attempts
        call_items = attempts.select("call_id", explode("item_keys").alias("item_key"))
        call_ids = materialize(
            call_items.join(about, "item_key", "left_semi").select("call_id").distinct()
        )
        return attempts.join(call_ids, "call_id", "left_semi")

    def send(
        self, requests: DataFrame, client_factory: ClientFactory, policy: CallPolicy
    ) -> Counter[str]:
        """Send the requests, log every attempt and return the counts of `answered` and `unanswered` batches.

        `requests` must be partitioned by `policy.deal` and have `batch_no`, `model_name`, the JSON `request` and its
        source `items`. A batch that exhausts its retries is logged and skipped; only a `CredentialsError` fails the job.
        """
        ship_package(self.spark)
        files.make_folder(self.spark, self.path)
        payloads = requests.select(
            "batch_no",
            "model_name",
            "request",
            col("items.review_id").alias("review_ids"),
            col("items.raw_text").alias("texts"),
            col("items.item_key").alias("item_keys"),
        )
        runner = _RequestRunner(
            client_factory,
            policy,
            files.to_arrow_uri(self.spark, self.path),
            run=uuid.uuid4().hex,
        )
        with temporary_settings(payloads.sparkSession, _SMALL_ARROW_BATCH_CONFIG):
            task_counts = payloads.mapInArrow(
                runner, "answered long, unanswered long"
            ).collect()
        outcomes = sum((Counter(row.asDict()) for row in task_counts), Counter())
        level = logging.WARNING if outcomes["unanswered"] else logging.INFO
        logger.log(
            level,
            "The model answered %d of %d batches",
            outcomes["answered"],
            outcomes.total(),
        )
        return outcomes


@dataclass
class _RequestRunner:
    """Sends one partition's requests through a single client. A retried task skips the parts already committed."""

    client_factory: ClientFactory
    policy: CallPolicy
    log_uri: str
    run: str
    last_microsecond: int = 0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.client_factory()
        rows = enumerate(_iter_rows(batches))
        file_system, folder = FileSystem.from_uri(self.log_uri)
        n_batches = n_answered = 0
        for part_no, part in groupby(
            rows, lambda indexed_row: indexed_row[0] // self.policy.calls_per_save
        ):
            file_name = (
                f"calls-{self.run}-{TaskContext.get().partitionId()}-{part_no}.parquet"
            )
            if not file_system.get_file_info(f"{folder}/{file_name}").is_file:
                attempts = (
                    {**row, **attempt}
                    for _, row in part
                    for attempt in self._attempts(client, row)
                )
                temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
                _write(attempts, file_system, temp_path)
                file_system.move(temp_path, f"{folder}/{file_name}")
            with pq.ParquetFile(
                f"{folder}/{file_name}", filesystem=file_system
            ) as part_file:
                outcomes = part_file.read(["attempt", "http_status"], use_threads=False)
            n_batches += pc.sum(pc.equal(outcomes["attempt"], 1)).as_py()
            n_answered += pc.sum(
                pc.equal(outcomes["http_status"], OK_STATUS), min_count=0
            ).as_py()
        yield pa.record_batch(
            {"answered": [n_answered], "unanswered": [n_batches - n_answered]}
        )

    def _attempts(
        self, client: Client, row: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        review_ids, texts = (
            [value or "" for value in row[column]] for column in ("review_ids", "texts")
        )
        request = Request(row["batch_no"], review_ids, texts, row["request"])
        for attempt in range(1, self.policy.max_attempts + 1):
            metadata = {
                "attempt": attempt,
                "call_id": self._next_id(),
                "called_at": datetime.now(UTC),
            }
            start_time = time.monotonic()
            outcome = _send_request(client, request)
            yield {
                **metadata,
                **outcome,
                "latency_ms": round(1000 * (time.monotonic() - start_time)),
            }
            failed = "error" in outcome
            if self.policy.pause_seconds:
                time.sleep(self.policy.pause_seconds * (2**attempt if failed else 1))
            if not failed:
                return

    def _next_id(self) -> int:
        self.last_microsecond = max(time.time_ns() // 1000, self.last_microsecond + 1)
        return self.last_microsecond << _TASK_BITS | TaskContext.get().partitionId() % (
            1 << _TASK_BITS
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            yield from batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()


def _write(
    attempts: Iterator[dict[str, Any]], file_system: FileSystem, path: str
) -> None:
    """Write one log file, encoding attempts in small chunks as they are produced.

    Output is buffered in a temporary file, so no upload stays open during the calls and a task that fails while
    making them leaves no partial file.
    """
    schema = to_arrow_schema(CALL_LOG)
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        with pq.ParquetWriter(buffer, schema) as writer:
            while chunk := list(islice(attempts, _ROWS_PER_CHUNK)):
                writer.write_batch(pa.RecordBatch.from_pylist(chunk, schema))
        buffer.seek(0)
        with file_system.open_output_stream(path) as output_stream:
            shutil.copyfileobj(buffer, output_stream)


def _send_request(client: Client, request: Request) -> dict[str, Any]:
    """Send a request and return its outcome. Error messages are omitted because they may contain credentials."""
    try:
        return {
            "http_status": OK_STATUS,
            "response_body": client(request).encode(errors="replace"),
        }
    except CredentialsError:
        raise
    except ServiceError as error:
        if error.refuses_credentials:
            raise CredentialsError(
                f"The model service refused the credentials with status {error.status}."
            ) from None
        return {"http_status": error.status, "error": type(error).__name__}
    except Exception as error:
        return {"error": type(error).__name__}

"""Working space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gripewatch.runtime.files import TemporaryFolder, require_replaceable

logger = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory if it is unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root()


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a job's outputs, which persist after the application exits."""
    output_dir = f"{shared_root(spark)}/gripewatch/{prefix}-{uuid.uuid4().hex}"
    logger.info("Writing to %s", output_dir)
    return output_dir


def application_folder(spark: SparkSession) -> str:
    """Return this application's own scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, f"{shared_root(spark)}/gripewatch"
        ).path
    return _application_folders[app_id]


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, cleaned up with the enclosing `scope` or on application exit."""
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate data on exit, so it does not accumulate in long-running jobs."""
    with closing(TemporaryFolder(spark, application_folder(spark))) as temp_dir:
        token = _scope_folder.set(temp_dir.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting any previous output, and return the written table."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back, so downstream steps reuse the result.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer accurate size
    statistics, so Spark broadcasts the result in a join only when it is actually small.
    """
    path = temporary_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="gripewatch-")

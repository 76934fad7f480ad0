"""Spark session creation and configuration for the library's jobs."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

from gripewatch.runtime import files, scratch

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A micro-batch uses more generated classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_FOLDER = Path(__file__).resolve().parents[1]
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("gripewatch").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, for the few steps that run Python there.

    This is a no-op if the package was loaded from an archive passed to `--py-files`.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_to or not _PACKAGE_FOLDER.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_FOLDER.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_FOLDER.parent).as_posix(),
                module.read_bytes(),
            )
    path = f"{scratch.application_folder(spark)}/gripewatch-{uuid.uuid4().hex}.zip"
    files.publish(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.full_uri(spark, path))
    _shipped_to.add(app_id)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a wide transformation: the larger of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_together(
    spark: SparkSession, actions: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}

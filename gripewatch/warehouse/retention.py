"""Warehouse retention: archive expired items and clean up superseded snapshots."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gripewatch.analytics.periods import created_since
from gripewatch.runtime import files, scratch
from gripewatch.runtime.session import temporary_settings
from gripewatch.warehouse.tables import FEEDBACK, TAGS, Warehouse

RETENTION_DAYS = 45

logger = logging.getLogger(__name__)


class RetentionResult(NamedTuple):
    """The number of archived items and the unreferenced paths left by earlier runs."""

    n_archived: int
    obsolete_paths: list[str]


def apply_retention(
    spark: SparkSession,
    location: str,
    archive_location: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> RetentionResult:
    """Move items created more than `retention_days` before `as_of`, and their tags, to the archive.

    The archive is a separate warehouse and is written first, so an interrupted run loses no data and a rerun
    completes the move. Orphan tags are retained. Archived ids that have since been reloaded are removed from the
    archive. Earlier snapshots may become unreadable, so no other job should be reading the warehouse.
    """
    if retention_days < 0 or files.qualify_path(spark, location) == files.qualify_path(
        spark, archive_location
    ):
        raise ValueError(
            "The days to keep must not be negative, and the archive needs a location of its own."
        )
    warehouse, archive = Warehouse.open(spark, location), Warehouse.create(
        spark, archive_location
    )
    is_expired = ~created_since(as_of - timedelta(days=retention_days))
    if n_expired := warehouse.feedback.filter(is_expired).count():
        is_retained = ~is_expired | col("created_at").isNull()
        with scratch.scope(spark), _one_file_per_task(spark):
            tables = {
                name: warehouse.snapshot.read_parts(name) for name in (FEEDBACK, TAGS)
            }
            archive = archive.upsert(
                {name: parts.filter(is_expired) for name, parts in tables.items()}
            )
            warehouse = warehouse.replace(
                {name: parts.filter(is_retained) for name, parts in tables.items()}
            )
    with scratch.scope(spark):
        reloaded_ids = scratch.materialize(
            archive.feedback.join(warehouse.feedback, "review_id", "semi").select(
                "review_id"
            )
        )
        if not reloaded_ids.isEmpty():
            archive = archive.replace(
                _read_feedback_and_tags(
                    archive, lambda df: df.join(reloaded_ids, "review_id", "anti")
                )
            )
    logger.info("Moved %d items from %s to %s", n_expired, location, archive_location)
    return RetentionResult(
        n_expired,
        warehouse.snapshot.free_superseded() + archive.snapshot.free_superseded(),
    )


def _one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each task to one input file, since combining files would mix their time ranges."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return temporary_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )


def _read_feedback_and_tags(
    warehouse: Warehouse, transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    return {name: transform(warehouse.snapshot.read(name)) for name in (FEEDBACK, TAGS)}

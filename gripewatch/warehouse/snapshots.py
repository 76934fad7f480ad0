"""Atomic commits across multiple Parquet tables.

Data folders are immutable. A commit writes its rows to new folders and then publishes one small manifest listing
the folders of every table, so an interrupted commit updates either all tables or none. Upserts are merge-on-read:
only the incoming rows are written, and newer folders take precedence at read time, so a small load does not
rewrite a large table. Folders are compacted when a table accumulates too many.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gripewatch.operators.joins import split_by_bloom_filter, upsert
from gripewatch.operators.ranking import latest_per_key
from gripewatch.operators.small_tables import empty_table
from gripewatch.runtime import files
from gripewatch.runtime.session import run_together

MAX_FOLDERS = 8
# Compaction also rewrites a table's base (oldest) folder once the delta folders reach this fraction of its size.
REWRITE_RATIO = 0.25

_VERSION_GLOB = "[0-9]" * 8 + "*"
_written_by_this_run: dict[str, files.ManagedPaths] = defaultdict(files.ManagedPaths)


@dataclass(frozen=True)
class Table:
    """A table definition with a primary key. `check` validates new rows and raises to reject them.

    Each file in a folder holds one range of `cluster_by`, so filters on those columns can skip most files.
    """

    schema: StructType
    key: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    check: Callable[[DataFrame], None] | None = None


@dataclass(frozen=True)
class Parts:
    """Rows to commit, split into clustered rows that are copied as is (`in_order`) and unsorted rows (`loose`)."""

    in_order: DataFrame
    loose: DataFrame

    def filter(self, condition: Column) -> "Parts":
        """Apply a filter to both parts."""
        return Parts(self.in_order.filter(condition), self.loose.filter(condition))


@dataclass(frozen=True)
class Snapshot:
    """A committed version of the tables under `location`. It remains readable while later commits are made.

    `notes` holds small JSON metadata values committed together with the tables.
    """

    spark: SparkSession
    location: str
    tables: Mapping[str, Table]
    version: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    last_batch_id: int = -1
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(
        cls, spark: SparkSession, location: str, tables: Mapping[str, Table]
    ) -> "Snapshot":
        """Load the latest snapshot. Before the first commit, this is version 0 with every table empty."""
        version = _get_latest_version(spark, location)
        return (
            cls.at(spark, location, tables, version)
            if version
            else cls(spark, location, tables)
        )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, Table],
        version: int,
    ) -> "Snapshot":
        """Load the snapshot at the given version."""
        manifest = json.loads(files.read_text(spark, _manifest_path(location, version)))
        return cls(spark, location, tables, version, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        return self._read(name, self.folders.get(name, []))

    def read_parts(self, name: str) -> Parts:
        """Read a table for rewriting. Only rows that delta folders may have changed need sorting and go in `loose`."""
        table = self.tables[name]
        folders = self.folders.get(name, [])
        base_df = self._read(name, folders[:1])
        delta_df = self._read(name, folders[1:])
        if len(folders) < 2:
            return Parts(base_df, delta_df)
        unchanged_df, candidate_df = split_by_bloom_filter(base_df, delta_df, table.key)
        return Parts(unchanged_df, upsert(candidate_df, delta_df, table.key))

    def commit(
        self,
        *,
        upserts: Mapping[str, DataFrame | Parts] | None = None,
        replacements: Mapping[str, DataFrame | Parts] | None = None,
        batch_id: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> "Snapshot":
        """Atomically commit upserts (one row per key) and full table overwrites, and return the new snapshot.

        Input rows are projected to each table's schema. Fails if another writer has committed since this
        snapshot was taken. A streaming job passes its `batch_id` so that it can use `last_batch_id` to detect
        replayed micro-batches.
        """
        writes = {
            name: partial(self._extend, name, [], rows)
            for name, rows in (replacements or {}).items()
        }
        for name, rows in (upserts or {}).items():
            writes[name] = partial(self._extend, name, self.folders.get(name, []), rows)
        manifest = {
            "folders": {**self.folders, **run_together(self.spark, writes)},
            "last_batch_id": self.last_batch_id if batch_id is None else batch_id,
            "notes": {**self.notes, **(notes or {})},
        }
        version = self.version + 1
        files.publish(
            self.spark,
            _manifest_path(self.location, version),
            json.dumps(manifest).encode(),
        )
        _written_by_this_run[self.location].note_made(
            _manifest_path(self.location, version)
        )
        _write_version_hint(self.spark, self.location, version)
        return replace(self, version=version, **manifest)

    def compact(self) -> "Snapshot":
        """Compact each table into a single clustered folder and commit the result."""
        return self.commit(
            replacements={name: self.read(name) for name in self.folders}
        )

    def free_superseded(self) -> list[str]:
        """Delete the folders and manifests written by this run that only earlier snapshots reference.

        Returns the superseded paths written by other runs. They are equally safe to delete, but the library only
        deletes paths it created in the same run.
        """
        _write_version_hint(self.spark, self.location, self.version)
        referenced_paths = {
            f"{self.location}/{folder}"
            for folders in self.folders.values()
            for folder in folders
        }
        referenced_paths.add(_manifest_path(self.location, self.version))

        def is_superseded(path: str) -> bool:
            return (
                path not in referenced_paths
                and int(path.rpartition("/")[2][:8]) <= self.version
            )

        _written_by_this_run[self.location].remove(self.spark, is_superseded)
        parents = (f"{self.location}/{name}" for name in (*self.tables, "_commits"))
        remaining_paths = (
            f"{parent}/{name}"
            for parent in parents
            for name in files.names(self.spark, f"{parent}/{_VERSION_GLOB}")
        )
        return list(filter(is_superseded, remaining_paths))

    def _extend(
        self, name: str, folders: Sequence[str], rows: DataFrame | Parts
    ) -> list[str]:
        all_folders = [*folders, self._write(name, rows)]
        if check := self.tables[name].check:
            check(self._read(name, all_folders[-1:]))
        if len(all_folders) <= MAX_FOLDERS:
            return all_folders
        sizes = [
            files.size_in_bytes(self.spark, f"{self.location}/{folder}")
            for folder in all_folders
        ]
        compact_from = 1 if sum(sizes[1:]) < REWRITE_RATIO * sizes[0] else 0
        return [
            *all_folders[:compact_from],
            self._write(name, self._read(name, all_folders[compact_from:])),
        ]

    def _write(self, name: str, rows: DataFrame | Parts) -> str:
        table = self.tables[name]
        folder = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        unsorted_df = rows.loose if isinstance(rows, Parts) else rows
        typed_df = unsorted_df.select(
            *(col(column.name).cast(column.dataType) for column in table.schema)
        )
        # Also sort by key so that a heavily skewed timestamp can be split across range partitions.
        output_df = (
            typed_df.orderBy(*dict.fromkeys((*table.cluster_by, *table.key)))
            if table.cluster_by
            else typed_df
        )
        if isinstance(rows, Parts):
            output_df = rows.in_order.unionByName(output_df)
        output_df.write.parquet(f"{self.location}/{folder}")
        _written_by_this_run[self.location].note_made(f"{self.location}/{folder}")
        return folder

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        if not folders:
            return empty_table(self.spark, table.schema)
        base_df, *delta_dfs = (
            self.spark.read.schema(table.schema).parquet(f"{self.location}/{path}")
            for path in folders
        )
        if len(delta_dfs) > 1:
            union_df = reduce(
                DataFrame.union,
                (df.withColumn("_order", lit(i)) for i, df in enumerate(delta_dfs)),
            )
            delta_dfs = [latest_per_key(union_df, table.key, "_order").drop("_order")]
        return (
            upsert(base_df, delta_dfs[0], table.key).select(*table.schema.names)
            if delta_dfs
            else base_df
        )


def _get_latest_version(spark: SparkSession, location: str) -> int:
    """Return the latest committed version, using the hint file to avoid listing all commits.

    The hint may be missing, partially written or stale after a writer failure.
    """
    try:
        version = int(files.read_text(spark, f"{location}/_commits/_hint"))
    except (Py4JJavaError, ValueError):
        version = 0
    if not files.exists(spark, _manifest_path(location, version)):
        return int(
            (
                files.last_file_name(spark, f"{location}/_commits/*.json") or "0"
            ).removesuffix(".json")
        )
    while files.exists(spark, _manifest_path(location, version + 1)):
        version += 1
    return version


def _write_version_hint(spark: SparkSession, location: str, version: int) -> None:
    files.write(spark, f"{location}/_commits/_hint", str(version).encode())


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version:08d}.json"

"""A daily counts table that is updated incrementally on each load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from gripewatch.analytics.pain import pain_weight
from gripewatch.functions.times import day_of
from gripewatch.operators.joins import add_to_totals, lookup_by_key
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import DATE, INT, LONG, STRING, schema_of
from gripewatch.sources.feed import REQUIRED_TO_LOAD, latest_versions, valid_rows
from gripewatch.warehouse.loading import supersedes
from gripewatch.warehouse.snapshots import Snapshot, Table

_GROUP_KEYS = ("day", "root_cause")
_CONTRIBUTION_COLUMNS = (*_GROUP_KEYS, "pain")
_TABLES = {
    "counts": Table(
        schema_of(day=DATE, root_cause=STRING, n=LONG, pain_score=LONG), _GROUP_KEYS
    ),
    "items": Table(
        schema_of(
            review_id=STRING, load_seq=LONG, day=DATE, root_cause=STRING, pain=INT
        ),
        ("review_id",),
    ),
}


@dataclass(frozen=True)
class DailyCounts:
    """Item counts and pain scores per day and root cause, stored under `location`.

    A second, narrow table tracks each item's contribution. This lets an update retract the item from its
    previous group and makes loads idempotent.
    """

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        """Return the counts for each day and root cause with at least one item."""
        return self._snapshot().read("counts").filter(col("n") > 0)

    def rebuild(self, enriched: DataFrame) -> None:
        """Recompute the counts for the entire warehouse from scratch."""
        items = materialize(
            _with_day_and_pain(enriched).select("review_id", *_CONTRIBUTION_COLUMNS)
        )
        counts = items.groupBy(*_GROUP_KEYS).agg(
            count("*").alias("n"), F.sum("pain").alias("pain_score")
        )
        self._snapshot().commit(
            replacements={
                "items": items.withColumn("load_seq", lit(None)),
                "counts": counts,
            }
        )

    def apply(self, tagged: DataFrame, *, newer_only: bool = False) -> DataFrame:
        """Merge tagged rows into the counts and return each group's `n_before`, `n_added`, `n_removed` and `n_after`.

        Use `newer_only` when rows may arrive out of order: a row is then applied only if its `load_seq` is higher
        than that of the version already counted.
        """
        before = self._snapshot()
        valid = _with_day_and_pain(valid_rows(tagged, REQUIRED_TO_LOAD))
        incoming = materialize(
            latest_versions(valid, *_CONTRIBUTION_COLUMNS, sequence="load_seq")
        )
        updates = lookup_by_key(incoming, before.read("items"), ["review_id"], "old")
        updates = materialize(
            updates.filter(supersedes("old")) if newer_only else updates
        )
        deltas = _aggregate_deltas(updates)
        counts = add_to_totals(before.read("counts"), deltas, _GROUP_KEYS)
        after = before.commit(upserts={"items": updates, "counts": counts})
        return _report(before.read("counts"), deltas, after.read("counts"))

    def _snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.location, _TABLES)


def _with_day_and_pain(df: DataFrame) -> DataFrame:
    return df.withColumns({"day": day_of(), "pain": pain_weight()})


def _aggregate_deltas(updates: DataFrame) -> DataFrame:
    def build_delta(columns: Sequence[str], sign: int) -> Column:
        return struct(*columns, lit(sign).alias("sign"))

    delta_pair = array(
        build_delta(_CONTRIBUTION_COLUMNS, 1),
        build_delta([f"old.{name}" for name in _CONTRIBUTION_COLUMNS], -1),
    )
    deltas = updates.select(inline(delta_pair)).filter(col("day").isNotNull())
    return deltas.groupBy(*_GROUP_KEYS).agg(
        F.sum("sign").alias("n"),
        F.sum(col("sign") * col("pain")).alias("pain_score"),
        count_if(col("sign") > 0).alias("n_added"),
        count_if(col("sign") < 0).alias("n_removed"),
    )


def _report(before: DataFrame, deltas: DataFrame, after: DataFrame) -> DataFrame:
    return (
        after.select(*_GROUP_KEYS, col("n").alias("n_after"))
        .join(
            before.select(*_GROUP_KEYS, col("n").alias("n_before")),
            list(_GROUP_KEYS),
            "left",
        )
        .join(deltas, list(_GROUP_KEYS), "left")
        .select(*_GROUP_KEYS, "n_before", "n_added", "n_removed", "n_after")
        .fillna(0)
        .filter(col("n_before") + col("n_added") > 0)
    )

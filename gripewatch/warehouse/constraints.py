"""Primary key, not-null and foreign key constraints. Parquet does not enforce them, so jobs check them explicitly."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gripewatch.functions.times import parse_time
from gripewatch.schemas import FEEDBACK_COLUMNS, LABEL_COLUMNS
from gripewatch.sources.feed import INVALID_TIME_REASON, REQUIRED_TO_LOAD


class ConstraintViolation(Exception):
    """Raised when rows violate a primary key or not-null constraint. The rows are not published."""


def check_constraints(
    feedback: DataFrame, tags: DataFrame, pending: DataFrame | None = None
) -> DataFrame:
    """Return `n_violations` per table and rule for the stored tables and any `pending` tagged rows."""
    reports = {
        "feedback": count_violations(feedback),
        "feedback_tags": count_violations(tags, parent=feedback),
    }
    if pending is not None:
        has_invalid_time = (
            col("created_at").isNotNull() & parse_time("created_at").isNull()
        )
        reports["tagged_feedback"] = count_violations(
            pending, row_rules={INVALID_TIME_REASON: has_invalid_time}
        )
    named_reports = (
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, named_reports)


def count_violations(
    rows: DataFrame,
    *,
    row_rules: Mapping[str, Column] | None = None,
    parent: DataFrame | None = None,
) -> DataFrame:
    """Count required-column nulls, duplicate ids, `row_rules` violations and rows missing from `parent` in one pass."""
    rules = {
        f"null_{name}": col(name).isNull()
        for name in REQUIRED_TO_LOAD
        if name in rows.columns
    }
    rules.update(row_rules or {})
    counts_by_id = rows.groupBy("review_id").agg(
        count("*").alias("n"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    totals = {rule: F.sum(rule) for rule in rules}
    totals["duplicate_review_id"] = count_if(
        col("review_id").isNotNull() & (col("n") > 1)
    )
    if parent is not None:
        parent_ids = (
            parent.select("review_id").distinct().withColumn("known", lit(True))
        )
        counts_by_id = counts_by_id.join(parent_ids.hint("merge"), "review_id", "left")
        totals["orphan_tag"] = F.sum(when(col("known").isNull(), col("n")))
    counts = counts_by_id.agg(
        *(total.alias(rule) for rule, total in totals.items())
    ).fillna(0)
    return counts.unpivot([], list(totals), "rule", "n_violations")


def enforce_feedback_rules(rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if the rows violate the feedback table's constraints."""
    _enforce_constraints(rows.select(*FEEDBACK_COLUMNS))


def enforce_tag_rules(rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if the rows violate the tag table's constraints. Orphan tags are allowed."""
    _enforce_constraints(rows.select("review_id", *LABEL_COLUMNS))


def _enforce_constraints(rows: DataFrame) -> None:
    violations = {rule: n for rule, n in count_violations(rows).collect() if n}
    if violations:
        raise ConstraintViolation(
            f"Refusing to publish rows that break these rules: {violations}"
        )

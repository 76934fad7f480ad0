"""Catalog views that expose a warehouse to SQL. Every commit repoints them at the new snapshot's folders.

Each view references its folders directly, so the enriched view always joins items and tags from the same snapshot.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gripewatch import schemas
from gripewatch.analytics.periods import Periods
from gripewatch.runtime import files
from gripewatch.runtime.session import run_together
from gripewatch.warehouse.enriched import ENRICHED_VIEW, FEEDBACK, TAGS
from gripewatch.warehouse.snapshots import Snapshot


def default_namespace(snapshot: Snapshot) -> str:
    """Return a namespace that is unique to the warehouse location."""
    location = files.qualify_path(snapshot.spark, snapshot.location)
    return f"gripewatch_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def create_or_update_views(snapshot: Snapshot, namespace: str) -> None:
    """Create or update the feedback, tag and enriched views so that they read from `snapshot`."""
    spark = snapshot.spark
    location = files.qualify_path(snapshot.spark, snapshot.location)
    feedback_sql, tags_sql = (
        _build_current_rows_sql(snapshot, location, name) for name in (FEEDBACK, TAGS)
    )
    enriched_columns = [
        *(f"items.{name}" for name in schemas.FEEDBACK_COLUMNS),
        *schemas.TAG_COLUMNS,
    ]
    views = {
        FEEDBACK: feedback_sql,
        TAGS: f"SELECT {', '.join(schemas.FEEDBACK_TAGS.names)} FROM ({tags_sql})",
        ENRICHED_VIEW: f"""
            SELECT /*+ MERGE(tags) */ {", ".join(enriched_columns)}
            FROM ({feedback_sql}) items JOIN ({tags_sql}) tags USING (review_id, created_at)""",
    }
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    qualified_names = {name: f"{_quote_identifier(namespace)}.{name}" for name in views}
    run_together(
        spark,
        {
            name: partial(_create_or_alter_view, spark, qualified_names[name], query)
            for name, query in views.items()
        },
    )


def count_rows_by_root_cause(
    spark: SparkSession, namespace: str, periods: Periods
) -> DataFrame:
    """Count tags, enriched rows and recent rows per root cause, plus total items, using only the catalog views."""
    quoted_namespace = _quote_identifier(namespace)
    return spark.sql(
        f"""
        SELECT root_cause, count_if(is_tag) AS n_tags, count_if(NOT is_tag) AS n_enriched,
               count_if(created_at >= CAST(:recent_start AS TIMESTAMP_NTZ)) AS n_last_48h,
               (SELECT count(*) FROM {quoted_namespace}.{FEEDBACK}) AS total_feedback
        FROM (
            SELECT root_cause, false AS is_tag, created_at FROM {quoted_namespace}.{ENRICHED_VIEW}
            UNION ALL
            SELECT root_cause, true, NULL FROM {quoted_namespace}.{TAGS}
        )
        GROUP BY root_cause""",
        {"recent_start": periods.recent_start.isoformat()},
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    # Use ALTER because replacing a view drops it first, so a concurrent reader could find it missing.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _build_current_rows_sql(snapshot: Snapshot, location: str, name: str) -> str:
    """Build the SQL for a table's current rows, taking each key from the latest folder that contains it."""
    table = snapshot.tables[name]
    folders = snapshot.folders.get(name)
    if not folders:
        null_columns = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in table.schema
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"
    columns = ", ".join(table.schema.names)
    key = ", ".join(table.key)
    ctes, selects = [], []
    for i, folder in enumerate(folders):
        ctes.append(
            f"folder_{i} AS (SELECT {columns} FROM parquet.{_quote_identifier(f'{location}/{folder}')})"
        )
        newer_keys = " UNION ALL ".join(
            f"SELECT {key} FROM folder_{j}" for j in range(i + 1, len(folders))
        )
        selects.append(
            f"SELECT {columns} FROM folder_{i}"
            + (newer_keys and f" LEFT ANTI JOIN ({newer_keys}) USING ({key})")
        )
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(selects)}"


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"

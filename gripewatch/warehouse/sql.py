"""Independent DuckDB SQL implementations of the warehouse queries, used by tests to verify the Spark results."""

from gripewatch.analytics.sql import ENRICHED
from gripewatch.schemas import FEEDBACK_COLUMNS, LABEL_COLUMNS
from gripewatch.sources.sql import HAS_VALID_TIME, IS_LOADABLE

LOAD_TIME = "TIMESTAMP '2025-05-20 17:00:00'"
INCOMING = f"""
incoming AS (
    SELECT * REPLACE (try_cast(created_at AS TIMESTAMP) AS created_at)
    FROM (FROM tagged_feedback WHERE {IS_LOADABLE})
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY load_seq DESC) = 1
)"""

ENRICHED_FEEDBACK = (
    "SELECT * EXCLUDE (tagged_at) FROM feedback JOIN feedback_tags USING (review_id)"
)

TOTAL_COUNT = "SELECT count(*) AS total_rows FROM feedback"

SPLIT_TAGGED = f"""
WITH {INCOMING}
SELECT 'feedback' AS table_name, review_id, created_at, source, product, raw_text FROM incoming
UNION ALL BY NAME
SELECT 'feedback_tags' AS table_name, review_id, sentiment, root_cause, urgency, summary, {LOAD_TIME} AS tagged_at
FROM incoming
"""

UPSERT_FEEDBACK = f"""
WITH {INCOMING}
SELECT * FROM feedback ANTI JOIN incoming USING (review_id)
UNION ALL SELECT review_id, created_at, source, product, raw_text FROM incoming
"""

UPSERT_TAGS = f"""
WITH {INCOMING}
SELECT * FROM feedback_tags ANTI JOIN incoming USING (review_id)
UNION ALL SELECT review_id, sentiment, root_cause, urgency, summary, {LOAD_TIME} FROM incoming
"""

_REQUIRED_COLUMNS = {
    "feedback": FEEDBACK_COLUMNS,
    "feedback_tags": ("review_id", *LABEL_COLUMNS),
    "tagged_feedback": (*FEEDBACK_COLUMNS, *LABEL_COLUMNS),
}
_NULL_RULES = " UNION ALL ".join(
    f"SELECT '{table}', 'null_{column}', count(*) FROM {table} WHERE {column} IS NULL"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)
_KEY_RULES = " UNION ALL ".join(
    f"SELECT '{table}', 'duplicate_review_id', count(*)"
    f" FROM (SELECT review_id FROM {table} GROUP BY ALL HAVING count(review_id) > 1)"
    for table in _REQUIRED_COLUMNS
)

CHECK_CONSTRAINTS = f"""
SELECT 'feedback_tags' AS table_name, 'orphan_tag' AS rule, count(*) AS n_violations
FROM feedback_tags ANTI JOIN feedback USING (review_id)
UNION ALL SELECT 'tagged_feedback', 'bad_created_at', count(created_at) FROM tagged_feedback WHERE NOT {HAS_VALID_TIME}
UNION ALL {_NULL_RULES}
UNION ALL {_KEY_RULES}
"""

LOAD_CHANGE_AUDIT = f"""
WITH {INCOMING}
SELECT i.review_id,
       CASE WHEN f.review_id IS NULL THEN 'insert'
            WHEN (f.created_at, f.source, f.product, f.raw_text) = (i.created_at, i.source, i.product, i.raw_text)
            THEN 'same' ELSE 'update' END AS feedback_change,
       CASE WHEN t.review_id IS NULL THEN 'insert'
            WHEN (t.sentiment, t.root_cause, t.urgency) = (i.sentiment, i.root_cause, i.urgency)
                 AND t.summary IS NOT DISTINCT FROM i.summary
            THEN 'same' ELSE 'update' END AS tag_change,
       t.root_cause AS old_root_cause, i.root_cause AS new_root_cause,
       coalesce(f.created_at::DATE <> i.created_at::DATE, false) AS moved_day
FROM incoming i LEFT JOIN feedback f ON f.review_id = i.review_id LEFT JOIN feedback_tags t ON t.review_id = i.review_id
"""

TAG_HISTORY = """
WITH marked AS (
    SELECT *, [sentiment, root_cause, urgency] IS DISTINCT FROM lag([sentiment, root_cause, urgency])
              OVER (PARTITION BY review_id ORDER BY load_seq) AS starts
    FROM (SELECT DISTINCT * FROM tagged_feedback WHERE review_id || sentiment || root_cause || urgency IS NOT NULL)
),
versions AS (
    SELECT review_id, version_no, sentiment, root_cause, urgency,
           arg_min(delivered_at, load_seq) AS valid_from, count(*) AS n_rows
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY review_id ORDER BY load_seq)::INT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_rows), lead(valid_from) OVER (PARTITION BY review_id ORDER BY version_no) AS valid_to, n_rows
FROM versions
"""

REFRESH_DAILY_COUNTS = f"""
WITH {ENRICHED}, {INCOMING},
entries AS (
    SELECT day, root_cause, if(review_id IN (SELECT review_id FROM incoming), 'removed', 'kept') AS fate FROM enriched
    UNION ALL SELECT created_at::DATE, root_cause, 'added' FROM incoming
)
SELECT day, root_cause, count(*) FILTER (fate <> 'added') AS n_before, count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate = 'removed') AS n_removed, count(*) FILTER (fate <> 'removed') AS n_after
FROM entries GROUP BY ALL
"""

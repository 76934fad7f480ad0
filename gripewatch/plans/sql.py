"""Independent DuckDB reference queries for the jobs, used by the tests to validate the Spark results."""

from gripewatch.analytics.sql import (
    DAILY_FOCUS,
    DAILY_TOTAL,
    DAILY_VOLUME,
    ENRICHED,
    IN_PAIN_WINDOW,
    IS_RECENT,
    PAIN_BY_PRODUCT,
    PAIN_SCORE,
    PAIN_WEIGHT,
    ROOT_CAUSE_MIX,
)
from gripewatch.detection.sql import (
    ANOMALY_BY_PRODUCT,
    ANOMALY_ZSCORE,
    FLAGGED_SAMPLES,
    ROUNDED_DETECTOR,
)
from gripewatch.sources.sql import IS_LOADABLE, IS_VALID
from gripewatch.tagging.sql import FALLBACK_SUMMARY, KEYWORD_TAGS
from gripewatch.warehouse.sql import LOAD_TIME, UPSERT_FEEDBACK, UPSERT_TAGS

TAG_FEEDBACK = f"""
WITH {KEYWORD_TAGS}
SELECT feed_seq, review_id, created_at, source, product, raw_text, keyword_tags.* EXCLUDE (asked)
FROM raw_feedback JOIN keyword_tags ON asked = coalesce(raw_text, '')
"""

TAG_FROM_LABELS = """
SELECT feed_seq, review_id, created_at, source, product, raw_text, true_sentiment AS sentiment,
       true_root_cause AS root_cause, true_urgency AS urgency, coalesce(summary, 'General feedback.') AS summary
FROM raw_feedback LEFT JOIN cause_summaries ON cause_summaries.root_cause = true_root_cause
"""

TAG_BACKLOG = f"""
WITH {KEYWORD_TAGS},
backlog AS (
    SELECT feedback.review_id, raw_text, if(stored.review_id IS NULL, 'inserted', 'replaced') AS action
    FROM feedback LEFT JOIN feedback_tags stored ON stored.review_id = feedback.review_id
    WHERE stored.review_id IS NULL OR summary = {FALLBACK_SUMMARY}
)
SELECT *, 'kept' AS action FROM feedback_tags ANTI JOIN backlog USING (review_id)
UNION ALL
SELECT review_id, sentiment, root_cause, urgency, summary, {LOAD_TIME}, action
FROM backlog JOIN keyword_tags ON asked = raw_text
"""

LOAD_WAREHOUSE = (
    f"SELECT * FROM ({UPSERT_FEEDBACK}) FULL JOIN ({UPSERT_TAGS}) USING (review_id)"
)

# These CTEs shadow `feedback` and `feedback_tags` with their post-load contents.
_POST_LOAD_CTES = f"""
loaded_feedback AS ({UPSERT_FEEDBACK}), loaded_tags AS ({UPSERT_TAGS}),
feedback AS (FROM loaded_feedback), feedback_tags AS (FROM loaded_tags)"""

PRODUCT_TRIAGE = f"""
WITH {_POST_LOAD_CTES},
samples AS (SELECT root_cause, list(review_id ORDER BY place) AS ids FROM ({FLAGGED_SAMPLES}) GROUP BY ALL)
SELECT product, root_cause, n_last_48h, z_score, flag, place AS pain_place, pain_score, coalesce(ids, []) AS sample_ids
FROM ({ANOMALY_BY_PRODUCT}) FULL JOIN ({PAIN_BY_PRODUCT}) USING (product, root_cause)
LEFT JOIN samples USING (root_cause)
"""

KEPT_AND_ARCHIVED = f"""
SELECT review_id, if(created_at < TIMESTAMP '2025-04-05 17:00:00', 'archive', 'warehouse') AS kept_in,
       * EXCLUDE (review_id)
FROM ({LOAD_WAREHOUSE})
"""

_TAG_COUNTS = f"""
root_cause, count(*) AS n_tags, count(created_at) AS n_enriched, count(*) FILTER ({IS_RECENT}) AS n_last_48h,
(SELECT count(*) FROM feedback) AS total_feedback"""

TAG_COUNTS_BY_STAGE = f"""
SELECT 'created' AS stage, {_TAG_COUNTS} FROM feedback_tags LEFT JOIN feedback USING (review_id) GROUP BY root_cause
UNION ALL (
    WITH {_POST_LOAD_CTES}
    SELECT 'loaded', {_TAG_COUNTS} FROM feedback_tags LEFT JOIN feedback USING (review_id) GROUP BY root_cause
    UNION ALL
    SELECT 'retagged', {_TAG_COUNTS} FROM ({TAG_BACKLOG}) LEFT JOIN feedback USING (review_id) GROUP BY root_cause
)
"""

EXPORT_FEEDBACK_CSV = """
SELECT record_no, review_id, date_trunc('second', created_at) AS created_at, source, product, raw_text
FROM (SELECT *, row_number() OVER (ORDER BY created_at, review_id) AS record_no FROM feedback)
"""

RUN_ANALYSES = f"""
SELECT root_cause, active_days, peak_day_n, total, high_urgency_count, pct_negative, n_last_48h, z_score, flag,
       n AS n_last_7d, pain_score
FROM (SELECT root_cause, count(*) AS active_days, max(n) AS peak_day_n FROM ({DAILY_VOLUME}) GROUP BY ALL)
JOIN ({ROOT_CAUSE_MIX}) USING (root_cause)
LEFT JOIN ({ANOMALY_ZSCORE}) USING (root_cause)
LEFT JOIN ({PAIN_SCORE}) USING (root_cause)
"""

REPORT_SNAPSHOT = f"""
WITH {ENRICHED},
samples AS (
    SELECT review_id, created_at, urgency, summary, raw_text FROM enriched
    WHERE root_cause = 'billing' AND {IS_RECENT} ORDER BY created_at DESC, review_id LIMIT 6
),
anomalies AS (SELECT * REPLACE ((flag <> 'normal')::INT AS flag) FROM ({ANOMALY_ZSCORE}))
SELECT (SELECT coalesce(list(r ORDER BY day), []) FROM ({DAILY_TOTAL}) r) AS daily_total,
       (SELECT coalesce(list(r ORDER BY day), []) FROM ({DAILY_FOCUS}) r) AS daily_billing,
       (SELECT coalesce(list(r ORDER BY total DESC, root_cause), []) FROM ({ROOT_CAUSE_MIX}) r) AS root_cause_mix,
       (SELECT coalesce(list(r ORDER BY pain_score DESC, root_cause DESC), []) FROM ({PAIN_SCORE}) r) AS pain_score,
       (SELECT coalesce(list(r ORDER BY z_score DESC NULLS LAST, root_cause), []) FROM anomalies r) AS anomaly,
       (SELECT coalesce(list(r ORDER BY created_at DESC, review_id), []) FROM samples r) AS sample_tickets,
       (SELECT count(*) FROM feedback) AS total_rows
"""

_LAST_VERSION = (
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY feed_seq DESC) = 1"
)

FEED_TO_ALERTS_OFFLINE = f"""
WITH loaded AS (FROM ({TAG_FROM_LABELS}) WHERE {IS_LOADABLE} {_LAST_VERSION}),
enriched AS (
    SELECT root_cause, try_cast(created_at AS TIMESTAMP) AS created_at, try_cast(created_at AS DATE) AS day FROM loaded
)
{ROUNDED_DETECTOR}
"""

ITEMS_AFTER_TAGGING_THE_FEED = f"""
WITH {KEYWORD_TAGS}, {ENRICHED},
loaded AS (FROM raw_feedback WHERE {IS_VALID} {_LAST_VERSION})
SELECT created_at, root_cause, urgency FROM enriched ANTI JOIN loaded USING (review_id)
UNION ALL
SELECT try_cast(created_at AS TIMESTAMP), root_cause, urgency FROM loaded JOIN keyword_tags ON asked = raw_text
"""

FEED_TO_REPORT_WITH_MODEL = f"""
SELECT root_cause, count(*) AS total, count(*) FILTER (urgency = 'high') AS high_urgency_count,
       sum(if({IN_PAIN_WINDOW}, {PAIN_WEIGHT}, 0))::BIGINT AS pain_score
FROM ({ITEMS_AFTER_TAGGING_THE_FEED}) GROUP BY ALL
"""

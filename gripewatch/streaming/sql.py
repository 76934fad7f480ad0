"""Reference DuckDB batch queries for the final streaming results. Tests compare the Spark output against these."""

from gripewatch.analytics.sql import ENRICHED, PAIN_WEIGHT
from gripewatch.detection.sql import ROUNDED_DETECTOR
from gripewatch.plans.sql import ITEMS_AFTER_TAGGING_THE_FEED, TAG_FEEDBACK
from gripewatch.sources.sql import IS_VALID
from gripewatch.warehouse.sql import INCOMING, UPSERT_FEEDBACK

CLEAN_FEED = f"""
SELECT DISTINCT review_id, try_cast(created_at AS TIMESTAMP) AS created_at, source, product, raw_text
FROM (FROM raw_feedback WHERE {IS_VALID})
"""

FEED_TAGS = (
    f"SELECT * EXCLUDE (created_at, source, product, raw_text) FROM ({TAG_FEEDBACK})"
)

STREAMED_WAREHOUSE = f"""
WITH {INCOMING},
tags AS (
    SELECT * FROM feedback_tags ANTI JOIN incoming USING (review_id)
    UNION ALL SELECT review_id, sentiment, root_cause, urgency, summary, delivered_at FROM incoming
)
SELECT * FROM ({UPSERT_FEEDBACK}) FULL JOIN tags USING (review_id)
"""

CORRECTED_DAILY_VOLUME = f"""
WITH {INCOMING}
SELECT created_at::DATE AS day, root_cause, count(*) AS n, sum({PAIN_WEIGHT})::BIGINT AS pain_score
FROM incoming GROUP BY ALL
"""

SLIDING_COUNTS = f"""
WITH {ENRICHED}
SELECT window_end, root_cause, count(*) AS n, count(*) FILTER (urgency = 'high') AS n_high
FROM (SELECT *, date_trunc('hour', created_at) + to_hours(unnest(range(1, 49))) AS window_end FROM enriched)
GROUP BY ALL
"""

URGENT_BURSTS = f"""
WITH {ENRICHED},
marked AS (
    SELECT product, root_cause, created_at,
           coalesce(created_at > lag(created_at) OVER in_order + INTERVAL 2 HOUR, true) AS opens
    FROM enriched WHERE urgency = 'high' WINDOW in_order AS (PARTITION BY product, root_cause ORDER BY created_at)
)
SELECT product, root_cause, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY product, root_cause ORDER BY created_at) AS burst FROM marked)
GROUP BY product, root_cause, burst HAVING n >= 2
"""

TAG_ARRIVALS = """
SELECT f.review_id, created_at, if(t.review_id IS NULL, 'missed', 'on_time') AS status, root_cause, urgency, tagged_at
FROM feedback f LEFT JOIN feedback_tags t ON t.review_id = f.review_id AND tagged_at <= created_at + INTERVAL 48 HOUR
"""

TOTALS_AND_ALERTS = f"""
WITH merged AS ({ITEMS_AFTER_TAGGING_THE_FEED}), enriched AS (SELECT *, created_at::DATE AS day FROM merged)
SELECT root_cause, total, n_last_48h, z_score, flag
FROM (SELECT root_cause, count(*) AS total FROM merged GROUP BY ALL) LEFT JOIN ({ROUNDED_DETECTOR}) USING (root_cause)
"""

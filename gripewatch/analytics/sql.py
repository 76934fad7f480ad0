"""Independent DuckDB reference queries for volume and pain scores, used by tests to validate the Spark results."""

PAIN_WEIGHT = "CASE urgency WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END"
ENRICHED = f"""
enriched AS (
    SELECT *, created_at::DATE AS day, {PAIN_WEIGHT} AS pain FROM feedback JOIN feedback_tags USING (review_id)
)"""
IS_RECENT = "created_at >= TIMESTAMP '2025-05-18 17:00:00'"
IN_BASELINE = "day BETWEEN DATE '2025-04-18' AND DATE '2025-05-17'"
IN_PAIN_WINDOW = "created_at >= TIMESTAMP '2025-05-13 17:00:00'"

MIX_MEASURES = """
    count(*) AS total,
    count(*) FILTER (urgency = 'high') AS high_urgency_count,
    ((2000 * count(*) FILTER (sentiment = 'negative') + count(*)) // (2 * count(*))) / 10 AS pct_negative"""

DAILY_VOLUME = f"WITH {ENRICHED} SELECT day, root_cause, count(*) AS n FROM enriched GROUP BY ALL ORDER BY ALL"

DAILY_TOTAL = (
    f"WITH {ENRICHED} SELECT day, count(*) AS n FROM enriched GROUP BY ALL ORDER BY day"
)

DAILY_FOCUS = (
    f"SELECT day, n FROM ({DAILY_VOLUME}) WHERE root_cause = 'billing' ORDER BY day"
)

TREND_SERIES = f"""
SELECT day, strftime(day, '%m-%d') AS label, everything.n AS total, coalesce(billing.n, 0) AS focus
FROM ({DAILY_TOTAL}) everything LEFT JOIN ({DAILY_FOCUS}) billing USING (day)
ORDER BY day
"""

ROOT_CAUSE_MIX = f"""
WITH {ENRICHED} SELECT root_cause, {MIX_MEASURES} FROM enriched GROUP BY root_cause ORDER BY total DESC, root_cause
"""

MIX_CUBE = f"""
WITH {ENRICHED}
SELECT grouping(product, source, root_cause)::INT AS rolled_up, product, source, root_cause, {MIX_MEASURES}
FROM enriched GROUP BY CUBE (product, source, root_cause) HAVING count(*) > 0
"""

RECENT_WINDOW = f"WITH {ENRICHED} SELECT * EXCLUDE (tagged_at, day, pain) FROM enriched WHERE {IS_RECENT}"

BASELINE_WINDOW = f"SELECT * FROM ({DAILY_VOLUME}) WHERE {IN_BASELINE} ORDER BY ALL"

PAIN_SCORE = f"""
WITH {ENRICHED}
SELECT root_cause, count(*) AS n, sum(pain)::BIGINT AS pain_score
FROM enriched WHERE {IN_PAIN_WINDOW} GROUP BY ALL ORDER BY pain_score DESC, root_cause DESC
"""

TOP_PAIN = f"""
SELECT row_number() OVER (ORDER BY pain_score DESC, root_cause DESC)::INT AS place,
       root_cause, replace(root_cause, '_', ' ') AS cause_label, pain_score
FROM ({PAIN_SCORE}) QUALIFY place <= 6 ORDER BY place
"""

PAIN_BY_PRODUCT = f"""
WITH {ENRICHED}
SELECT product, row_number() OVER (PARTITION BY product ORDER BY sum(pain) DESC, root_cause DESC)::INT AS place,
       root_cause, count(*) AS n, sum(pain)::BIGINT AS pain_score,
       sum(pain) / sum(sum(pain)) OVER (PARTITION BY product) AS pain_share
FROM enriched WHERE {IN_PAIN_WINDOW} GROUP BY product, root_cause QUALIFY place <= 3
"""

PAIN_ROLLING = f"""
WITH {ENRICHED},
by_shown_day AS (
    SELECT root_cause, day, pain, DATE '2025-04-06' + unnest(range(45))::INT AS shown FROM enriched
),
weekly AS (
    SELECT shown, root_cause,
           coalesce(sum(pain) FILTER (shown - day BETWEEN 0 AND 6), 0)::BIGINT AS this_week,
           coalesce(sum(pain) FILTER (shown - day BETWEEN 7 AND 13), 0)::BIGINT AS week_before
    FROM by_shown_day GROUP BY ALL
)
SELECT shown AS day, root_cause, this_week AS pain_7d, this_week - week_before AS change_7d,
       rank() OVER (PARTITION BY shown ORDER BY this_week DESC)::INT AS pain_rank
FROM weekly
"""

"""Independent DuckDB SQL implementations of the detector queries, used in tests to validate the Spark results.

In these queries, `k` is the number of baseline counts, `s` is their sum, `v` is their variance times `k` squared
and `r` is the recent count.
"""

from gripewatch.analytics.sql import ENRICHED, IN_BASELINE, IS_RECENT

MOMENTS = "count(*) AS k, sum(n) AS s, count(*) * sum(n * n) - sum(n) * sum(n) AS v"
Z_SCORE = "(r * k - 2 * s) / (2 * sqrt(nullif(v, 0)))"
ABOVE_TWO_DEVIATIONS = "r * k > 2 * s AND (r * k - 2 * s) * (r * k - 2 * s) > 16 * v"
FLAG = f"CASE WHEN v > 0 AND {ABOVE_TWO_DEVIATIONS} THEN 'ANOMALY - investigate' ELSE 'normal' END"
SCORES = f"""
    r AS n_last_48h, s / k AS baseline_daily_mean, sqrt(v) / k AS baseline_daily_stddev,
    {Z_SCORE} AS z_score, {FLAG} AS flag"""

# Cast via VARCHAR before rounding because DuckDB rounds a double's binary value, not its decimal representation.
ROUNDED_DETECTOR = f"""
SELECT root_cause, n_last_48h, round(COLUMNS('^(baseline_|z_).*')::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS '\\0', flag
FROM (
    SELECT root_cause, {SCORES}
    FROM (SELECT root_cause, count(*) AS r FROM enriched WHERE {IS_RECENT} GROUP BY ALL)
    JOIN (
        SELECT root_cause, {MOMENTS}
        FROM (SELECT root_cause, day, count(*) AS n FROM enriched WHERE {IN_BASELINE} GROUP BY ALL) GROUP BY ALL
    ) USING (root_cause)
)
ORDER BY 5 DESC NULLS LAST, root_cause
"""

ANOMALY_ZSCORE = f"WITH {ENRICHED} {ROUNDED_DETECTOR}"

FLAGGED_CAUSES = f"SELECT root_cause FROM ({ANOMALY_ZSCORE}) WHERE flag <> 'normal'"

BASELINE_STATS = f"""
WITH {ENRICHED}
SELECT root_cause, count(*) AS active_days, sum(n)::BIGINT AS n_rows, avg(n) AS mean_n, stddev_pop(n) AS stddev_n
FROM (SELECT root_cause, day, count(*) AS n FROM enriched WHERE {IN_BASELINE} GROUP BY ALL) GROUP BY ALL
"""

RECENT_COUNTS = f"""
WITH {ENRICHED} SELECT root_cause, count(*) AS n_last_48h FROM enriched WHERE {IS_RECENT} GROUP BY ALL
"""

RECENT_VS_BASELINE = f"""
SELECT root_cause, n_last_48h, mean_n, stddev_n FROM ({RECENT_COUNTS}) JOIN ({BASELINE_STATS}) USING (root_cause)
"""

PRODUCT_SERIES = f"""
{ENRICHED},
recent AS (SELECT product, root_cause, count(*) AS r FROM enriched WHERE {IS_RECENT} GROUP BY ALL),
days AS (SELECT product, root_cause, day, count(*) AS n FROM enriched WHERE {IN_BASELINE} GROUP BY ALL)"""

ANOMALY_BY_PRODUCT = f"""
WITH {PRODUCT_SERIES}
SELECT product, root_cause, {SCORES}
FROM recent JOIN (SELECT product, root_cause, {MOMENTS} FROM days GROUP BY ALL) USING (product, root_cause)
"""

ANOMALY_CLIPPED_BASELINE = f"""
WITH RECURSIVE {PRODUCT_SERIES},
clipping AS (
    SELECT product, root_cause, list(n) AS kept FROM days GROUP BY ALL
    UNION
    SELECT product, root_cause, list_filter(kept, lambda n: n * k <= s OR (n * k - s) * (n * k - s) <= 4 * v)
    FROM (
        SELECT *, len(kept) AS k, list_sum(kept) AS s,
               k * list_sum(list_transform(kept, lambda n: n * n)) - s * s AS v
        FROM clipping
    )
),
settled AS (
    SELECT product, root_cause, max(len(kept)) AS all_days, unnest(arg_min(kept, len(kept))) AS n
    FROM clipping GROUP BY product, root_cause
)
SELECT product, root_cause, r AS n_last_48h, (all_days - k)::INT AS days_removed, k::INT AS days_kept,
       s / k AS clipped_mean, sqrt(v) / k AS clipped_stddev, {Z_SCORE} AS z_score, {FLAG} AS flag
FROM recent JOIN (SELECT product, root_cause, all_days, {MOMENTS} FROM settled GROUP BY ALL) USING (product, root_cause)
"""

ANOMALY_ZERO_FILLED = f"""
WITH {ENRICHED},
days AS (
    SELECT root_cause, day, count(*) FILTER ({IN_BASELINE}) AS n, count(*) FILTER ({IS_RECENT}) AS recent
    FROM enriched GROUP BY ALL
),
series AS (
    SELECT root_cause, sum(recent)::BIGINT AS r, 30 AS k, sum(n) AS s, 30 * sum(n * n) - sum(n) * sum(n) AS v
    FROM days GROUP BY root_cause
)
SELECT root_cause, r AS n_last_48h, s / k AS baseline_daily_mean, sqrt(v) / k AS baseline_daily_stddev,
       {Z_SCORE} AS z_score,
       CASE WHEN s = 0 THEN 'new cause'
            WHEN {ABOVE_TWO_DEVIATIONS} THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM series WHERE r + s > 0
"""

ANOMALY_WEEKDAY_ADJUSTED = f"""
WITH {ENRICHED},
weeks AS (
    SELECT root_cause, back, count(*) AS n
    FROM (SELECT root_cause, created_at, unnest(range(9)) AS back FROM enriched)
    WHERE created_at + to_weeks(back) >= TIMESTAMP '2025-05-18 17:00:00'
      AND created_at + to_weeks(back) < TIMESTAMP '2025-05-20 17:00:00'
    GROUP BY ALL
),
series AS (
    SELECT root_cause, sum(if(back = 0, n, 0))::BIGINT AS r, sum(if(back > 0, n, 0)) AS s,
           8 * sum(if(back > 0, n * n, 0)) - s * s AS v
    FROM weeks GROUP BY root_cause
)
SELECT root_cause, r AS n_last_48h, s / 8 AS baseline_mean, sqrt(v) / 8 AS baseline_stddev,
       (8 * r - s) / sqrt(nullif(v, 0)) AS z_score,
       CASE WHEN z_score > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM series
"""

NEGATIVE_SHARE_SHIFT = f"""
WITH {ENRICHED},
shares AS (
    SELECT product, count(*) FILTER ({IS_RECENT}) AS n_recent, count(*) FILTER ({IN_BASELINE}) AS n_baseline,
           avg(negative) FILTER ({IS_RECENT}) AS recent_share, avg(negative) FILTER ({IN_BASELINE}) AS baseline_share,
           avg(negative) AS p
    FROM (SELECT *, (sentiment = 'negative')::INT AS negative FROM enriched WHERE {IS_RECENT} OR {IN_BASELINE})
    GROUP BY product
)
SELECT * EXCLUDE (p),
       (recent_share - baseline_share) / nullif(sqrt(p * (1 - p) * (1 / n_recent + 1 / n_baseline)), 0) AS z_score,
       CASE WHEN z_score > 2 + 1e-12 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM shares WHERE n_recent > 0 AND n_baseline > 0
"""

SLOW_RISE_ALERTS = f"""
WITH RECURSIVE {ENRICHED},
days AS (SELECT root_cause, day, count(*) AS n FROM enriched GROUP BY ALL),
baseline AS (
    SELECT root_cause, sum(n) / 30 AS mean, sqrt(30 * sum(n * n) - sum(n) * sum(n)) / 30 AS deviation
    FROM days WHERE day BETWEEN DATE '2025-02-20' AND DATE '2025-03-21' GROUP BY root_cause HAVING deviation > 0
),
walk AS (
    SELECT root_cause, DATE '2025-03-21' AS day, 0::BIGINT AS n, 0::DOUBLE AS running FROM baseline
    UNION ALL
    SELECT walk.root_cause, walk.day + 1, coalesce(days.n, 0),
           greatest(0, running + (coalesce(days.n, 0) - mean) / deviation - 0.5)
    FROM walk JOIN baseline USING (root_cause)
    LEFT JOIN days ON days.root_cause = walk.root_cause AND days.day = walk.day + 1
    WHERE walk.day < DATE '2025-05-19'
)
SELECT root_cause, day, n, round(running, 6) AS score, score > 5 AS alert FROM walk WHERE day > DATE '2025-03-21'
"""

ANOMALY_BACKTEST = f"""
WITH {ENRICHED},
seen AS (
    FROM (SELECT *, TIMESTAMP '2025-04-06 17:00:00' + to_days(unnest(range(45))) AS checked_at FROM enriched)
    WHERE coalesce(tagged_at, created_at) <= checked_at
),
recent AS (
    SELECT checked_at, root_cause, count(*) AS r
    FROM seen WHERE created_at >= checked_at - INTERVAL 48 HOUR GROUP BY ALL
),
days AS (
    SELECT checked_at, root_cause, day, count(*) AS n
    FROM seen WHERE checked_at::DATE - day BETWEEN 3 AND 32 GROUP BY ALL
)
SELECT checked_at, root_cause, {SCORES}
FROM recent JOIN (SELECT checked_at, root_cause, {MOMENTS} FROM days GROUP BY ALL) USING (checked_at, root_cause)
"""

ALERT_EPISODES = f"""
WITH {ENRICHED},
recent AS (
    SELECT root_cause, checked_at, checked_at::DATE AS checked_on, count(*) AS r
    FROM (SELECT *, date_trunc('hour', created_at) + to_hours(unnest(range(1, 49))) AS checked_at FROM enriched)
    WHERE checked_at BETWEEN TIMESTAMP '2025-03-24 00:00:00' AND TIMESTAMP '2025-05-20 17:00:00' GROUP BY ALL
),
days AS (SELECT root_cause, day, count(*) AS n FROM enriched GROUP BY ALL),
baseline AS (
    SELECT root_cause, checked_on, {MOMENTS}
    FROM (SELECT root_cause, n, day + unnest(range(3, 33))::INT AS checked_on FROM days) GROUP BY ALL
),
flagged AS (
    SELECT root_cause, checked_at, {Z_SCORE} AS z,
           checked_at - to_hours(row_number() OVER (PARTITION BY root_cause ORDER BY checked_at)) AS episode
    FROM recent JOIN baseline USING (root_cause, checked_on) WHERE v > 0 AND {ABOVE_TWO_DEVIATIONS}
)
SELECT root_cause, min(checked_at) AS started_at, max(checked_at) AS last_flagged_at, count(*) AS n_hours,
       max(z) AS peak_z, max(checked_at) = TIMESTAMP '2025-05-20 17:00:00' AS still_open
FROM flagged GROUP BY root_cause, episode
"""

DETECTOR_SWEEP = f"""
WITH {ENRICHED},
settings AS (SELECT window_hours, unnest([2, 3, 4, 5]) AS threshold FROM (SELECT unnest([24, 48, 72]) AS window_hours)),
checks AS (
    SELECT window_hours, checked_at, checked_at - to_hours(window_hours) AS opens
    FROM (
        SELECT window_hours, TIMESTAMP '2025-04-06 17:00:00' + to_days(unnest(range(45))) AS checked_at
        FROM (SELECT DISTINCT window_hours FROM settings)
    )
),
recent AS (
    SELECT window_hours, checked_at, product, root_cause, count(*) AS r
    FROM checks JOIN enriched ON created_at >= opens AND created_at < checked_at GROUP BY ALL
),
baseline AS (
    SELECT window_hours, checked_at, product, root_cause, {MOMENTS}
    FROM checks JOIN (SELECT product, root_cause, day, count(*) AS n FROM enriched GROUP BY ALL)
      ON day >= opens::DATE - 30 AND day < opens::DATE
    GROUP BY ALL
),
scored AS (
    SELECT window_hours, product, (24 * r * k - window_hours * s) / (window_hours * sqrt(v)) AS z
    FROM recent JOIN baseline USING (window_hours, checked_at, product, root_cause) WHERE v > 0
)
SELECT window_hours, threshold, count(z) AS n_scored, count(*) FILTER (z > threshold) AS n_alerts,
       count(DISTINCT product) FILTER (z > threshold) AS n_products
FROM settings LEFT JOIN scored USING (window_hours) GROUP BY window_hours, threshold
"""

HEADLINE_ALERT = f"""
SELECT * FROM ({ANOMALY_ZSCORE}) ORDER BY root_cause = 'billing' DESC, z_score DESC NULLS LAST, root_cause LIMIT 1
"""

DASHBOARD_BANNER = f"""
SELECT replace(root_cause, '_', ' ') AS cause, printf('%,d', n_last_48h) AS recent_items,
       printf('%,.2f', baseline_daily_mean) AS usual_per_day, coalesce(printf('%,.2f', z_score), '—') AS z_score,
       (SELECT printf('%,d', count(*)) FROM feedback) AS all_items
FROM ({HEADLINE_ALERT})
"""

FLAGGED_SAMPLES = f"""
WITH {ENRICHED}
SELECT root_cause, row_number() OVER (PARTITION BY root_cause ORDER BY created_at DESC, review_id)::INT AS place,
       review_id, created_at, urgency, summary, raw_text
FROM enriched WHERE {IS_RECENT} AND root_cause IN ({FLAGGED_CAUSES}) QUALIFY place <= 6
"""

SPIKE_DRIVERS = f"""
WITH {ENRICHED},
origins AS (
    SELECT root_cause, product, source, count(*) FILTER ({IS_RECENT}) AS n_recent,
           count(*) FILTER ({IN_BASELINE}) AS n_baseline, (15 * n_recent - n_baseline) / 15 AS excess
    FROM enriched WHERE root_cause IN ({FLAGGED_CAUSES}) GROUP BY root_cause, product, source
)
SELECT root_cause, row_number() OVER (PARTITION BY root_cause ORDER BY excess DESC, product, source)::INT AS place,
       product, source, n_recent, n_baseline, excess
FROM origins WHERE excess > 0 QUALIFY place <= 10
"""

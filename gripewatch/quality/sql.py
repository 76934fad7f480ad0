"""Independent DuckDB SQL implementations of the quality queries, used in tests to validate the Spark results."""

from gripewatch.analytics.sql import ENRICHED
from gripewatch.sources.sql import HAS_VALID_TIME, LATEST_FEED
from gripewatch.tagging.sql import ALIGNED, FALLBACK_SUMMARY, HAS_VALID_LABELS, REPLIES

FEED_QUALITY_DAILY = f"""
WITH compared AS (
    SELECT *, CASE WHEN {HAS_VALID_TIME} THEN try_cast(created_at AS TIMESTAMP) END AS written_at,
           to_json([review_id, created_at, source, product, raw_text])::VARCHAR AS content,
           if(review_id IS NULL, NULL, lag(content) OVER (PARTITION BY review_id ORDER BY feed_seq)) AS earlier
    FROM raw_feedback
)
SELECT received_at::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (review_id || created_at || source || product || raw_text IS NULL) AS n_incomplete,
       count(created_at) - count(written_at) AS n_bad_time,
       count(*) FILTER (received_at > written_at + INTERVAL 48 HOUR) AS n_late,
       count(*) FILTER (received_at < written_at) AS n_future,
       count(*) FILTER (content = earlier) AS n_resent, count(*) FILTER (content <> earlier) AS n_edited
FROM compared GROUP BY ALL
"""

REPLY_HEALTH_DAILY = f"""
WITH {ALIGNED}
SELECT called_at::DATE AS day, model_name, count(DISTINCT call_id) AS n_calls,
       count(DISTINCT call_id) FILTER (tag_status = 'error') AS n_failed,
       count(DISTINCT call_id) FILTER (tag_status = 'unparsed') AS n_unparsed,
       count(DISTINCT call_id) FILTER (count_mismatch) AS n_mismatched, count(*) AS n_items,
       100 * avg((tag_status <> 'ok')::INT) AS pct_defaulted, avg(latency_ms) FILTER (pos = 0) AS mean_latency_ms
FROM aligned GROUP BY ALL
"""

_TOKEN_SHARES = ", ".join(
    f"sum(if(json_type(body, '$.usage.{name}') LIKE '%BIGINT', (body ->> '$.usage.{name}')::DOUBLE, 0)"
    f" / len(review_ids)) AS {name}"
    for name in ("input_tokens", "output_tokens")
)

TOKEN_USAGE_BY_PRODUCT = f"""
WITH {REPLIES}, {LATEST_FEED}
SELECT model_name, coalesce(product, '(unknown)') AS product, count(*) AS n_sent, {_TOKEN_SHARES}
FROM (SELECT *, unnest(review_ids) AS review_id FROM bodies) LEFT JOIN latest USING (review_id) GROUP BY 1, 2
"""

TAGGER_ACCURACY = f"""
WITH {ALIGNED}, {LATEST_FEED},
truth AS (
    SELECT review_id, true_sentiment AS sentiment, true_root_cause AS root_cause, true_urgency AS urgency
    FROM latest WHERE {HAS_VALID_LABELS}
)
SELECT model_name, count_mismatch, count(*) AS n, avg((a.sentiment = t.sentiment)::INT) AS sentiment_accuracy,
       avg((a.root_cause = t.root_cause)::INT) AS root_cause_accuracy,
       avg((a.urgency = t.urgency)::INT) AS urgency_accuracy,
       avg(((a.sentiment, a.root_cause, a.urgency) = (t.sentiment, t.root_cause, t.urgency))::INT) AS all_accuracy
FROM aligned a JOIN truth t USING (review_id) WHERE tag_status = 'ok' GROUP BY ALL
"""

_LABEL_PAIRS = f"""
{ALIGNED}, {LATEST_FEED},
pairs AS (
    SELECT answers.* FROM (
        SELECT model_name, unnest(['sentiment', 'root_cause', 'urgency']) AS tag_field,
               unnest([true_sentiment, true_root_cause, true_urgency]) AS true_label,
               unnest([sentiment, root_cause, urgency]) AS predicted_label
        FROM aligned JOIN latest USING (review_id) WHERE usable
    ) answers JOIN taxonomy ON taxonomy.tag_field = answers.tag_field AND tag_value = true_label
)"""

TAGGER_CONFUSION = f"""
WITH {_LABEL_PAIRS}
SELECT *, n / sum(n) OVER (PARTITION BY model_name, tag_field, true_label) AS share_of_true
FROM (SELECT *, count(*) AS n FROM pairs GROUP BY ALL)
"""

TAGGER_LABEL_SCORES = f"""
WITH {_LABEL_PAIRS},
labels AS (
    SELECT model_name, unnest((SELECT list(taxonomy) FROM taxonomy), recursive := true)
    FROM (SELECT DISTINCT model_name FROM model_calls)
)
SELECT model_name, tag_field, tag_value, count(*) FILTER (true_label = tag_value) AS n_true,
       count(*) FILTER (predicted_label = tag_value) AS n_predicted,
       count(*) FILTER (true_label = tag_value AND predicted_label = tag_value) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision_score, n_correct / nullif(n_true, 0) AS recall_score,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1_score
FROM labels LEFT JOIN pairs USING (model_name, tag_field) GROUP BY model_name, tag_field, tag_value
"""

KEYWORD_BASELINE_WEEKLY = f"""
WITH {LATEST_FEED}
SELECT date_trunc('week', received_at)::DATE AS week_start, true_root_cause, count(*) AS n, count(guess) AS n_matched,
       count(*) FILTER (guess = true_root_cause) AS n_correct, n_correct / n AS recall
FROM (
    SELECT *, (SELECT arg_min(root_cause, rule_no) FROM keyword_rules WHERE contains(raw_text, phrase)) AS guess
    FROM latest
)
WHERE true_root_cause IN (SELECT tag_value FROM taxonomy WHERE tag_field = 'root_cause') GROUP BY 1, 2
"""

MODEL_AGREEMENT = f"""
WITH {ALIGNED},
votes AS (
    SELECT review_id, model_name, unnest(['sentiment', 'root_cause', 'urgency']) AS tag_field,
           unnest([sentiment, root_cause, urgency]) AS label
    FROM (
        FROM aligned WHERE usable
        QUALIFY row_number() OVER (PARTITION BY review_id, model_name ORDER BY call_id DESC, pos DESC) = 1
    )
),
pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, tag_field, a.label AS label_a, b.label AS label_b
    FROM votes a JOIN votes b USING (review_id, tag_field) WHERE a.model_name < b.model_name
),
coincidences AS (
    SELECT model_a, model_b, tag_field, sum(a.uses * b.uses) AS expected
    FROM (SELECT model_a, model_b, tag_field, label_a AS label, count(*) AS uses FROM pairs GROUP BY ALL) a
    JOIN (SELECT model_a, model_b, tag_field, label_b AS label, count(*) AS uses FROM pairs GROUP BY ALL) b
    USING (model_a, model_b, tag_field, label) GROUP BY ALL
)
SELECT model_a, model_b, tag_field, n, agreement,
       (agreement - coalesce(expected, 0) / (n * n)) / nullif(1 - coalesce(expected, 0) / (n * n), 0) AS kappa
FROM (
    SELECT model_a, model_b, tag_field, count(*) AS n, avg((label_a = label_b)::INT) AS agreement
    FROM pairs GROUP BY ALL
)
LEFT JOIN coincidences USING (model_a, model_b, tag_field)
"""

TAGGING_COVERAGE = f"""
SELECT created_at::DATE AS day, source, count(*) AS n_feedback, count(*) FILTER (defaulted IS NULL) AS n_untagged,
       count(*) FILTER (defaulted) AS n_defaulted, count(*) FILTER (NOT defaulted AND NOT is_valid) AS n_off_taxonomy,
       count(*) FILTER (NOT defaulted AND is_valid) AS n_usable, 100 * n_usable / n_feedback AS pct_usable
FROM feedback LEFT JOIN (
    SELECT review_id, summary IS NOT DISTINCT FROM {FALLBACK_SUMMARY} AS defaulted, {HAS_VALID_LABELS} AS is_valid
    FROM feedback_tags
) USING (review_id) GROUP BY 1, 2
"""

SUMMARY_AUDIT = rf"""
WITH {ENRICHED}
SELECT root_cause,
       CASE WHEN words = 0 THEN 'missing' WHEN summary = {FALLBACK_SUMMARY} THEN 'defaulted'
            WHEN summary = raw_text THEN 'copied' WHEN words >= 15 THEN 'too_long' ELSE 'ok' END AS verdict,
       count(*) AS n, max(words)::INT AS max_words, min(review_id) AS example_id
FROM (SELECT *, len(regexp_extract_all(coalesce(summary, ''), '[^ \t\r\n]+')) AS words FROM enriched) GROUP BY ALL
"""

# DuckDB lowercases each character independently; Unicode special-cases dotted capital I and word-final sigma.
LOWER_TEXT = r"""lower(regexp_replace(replace(raw_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"""

LABEL_CONSISTENCY = rf"""
WITH {ENRICHED},
votes AS (
    SELECT trim(regexp_replace({LOWER_TEXT}, '[ \t\r\n]+', ' ', 'g'), ' ') AS wording, root_cause, count(*) AS votes
    FROM enriched WHERE summary IS DISTINCT FROM {FALLBACK_SUMMARY} GROUP BY ALL
)
SELECT wording, sum(votes)::BIGINT AS n, count(*) AS n_causes,
       first(root_cause ORDER BY votes DESC, root_cause) AS majority_cause, n - max(votes) AS n_dissent
FROM votes WHERE wording <> '' GROUP BY wording HAVING count(*) > 1
"""

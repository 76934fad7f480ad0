"""Independent DuckDB SQL implementations of the tagging queries, used by the tests to verify the Spark results."""

from gripewatch.sources.sql import LATEST_FEED

FALLBACK_SUMMARY = "'(validation failed, defaulted)'"
HAS_VALID_LABELS = """coalesce(
    sentiment IN (SELECT tag_value FROM taxonomy WHERE tag_field = 'sentiment')
    AND root_cause IN (SELECT tag_value FROM taxonomy WHERE tag_field = 'root_cause')
    AND urgency IN (SELECT tag_value FROM taxonomy WHERE tag_field = 'urgency'), false)"""
TAG_OR_FALLBACK = f"""
    if(is_valid, sentiment, 'neutral') AS sentiment, if(is_valid, root_cause, 'other') AS root_cause,
    if(is_valid, urgency, 'low') AS urgency, if(is_valid, summary, {FALLBACK_SUMMARY}) AS summary"""

_TRIM_PATTERN = r"'^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'"
_STRING_FIELDS = ", ".join(
    f"CASE WHEN json_type(element, '$.{field}') = 'VARCHAR' THEN element ->> '$.{field}' END AS {field}"
    for field in ("sentiment", "root_cause", "urgency", "summary")
)

REPLIES = f"""
bodies AS (SELECT *, CASE WHEN json_valid(response_body) THEN response_body END::JSON AS body FROM model_calls),
block_texts AS (
    SELECT *, CASE WHEN http_status = 200 AND json_type(body, '$.content') = 'ARRAY' THEN coalesce(array_to_string([
        b ->> '$.text' FOR b IN json_extract(body, '$.content[*]')
        IF (b ->> '$.type') = 'text' AND json_type(b, '$.text') = 'VARCHAR'
    ], ''), '') END AS joined
    FROM bodies
),
replies AS (
    SELECT *,
           joined.regexp_replace({_TRIM_PATTERN}, '', 'g').regexp_replace('^```json', '').regexp_replace('^```', '')
                 .regexp_replace('```$', '').regexp_replace({_TRIM_PATTERN}, '', 'g') AS reply,
           CASE WHEN json_valid(reply) THEN reply END::JSON AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM block_texts
)"""

ALIGNED = f"""
{REPLIES},
sent AS (
    SELECT *, elements[pos + 1] AS element
    FROM (SELECT *, unnest(review_ids) AS review_id, (generate_subscripts(review_ids, 1) - 1)::INT AS pos FROM replies)
),
aligned AS (
    SELECT call_id, called_at, model_name, latency_ms, pos, review_id, {TAG_OR_FALLBACK},
           CASE WHEN reply IS NULL THEN 'error' WHEN elements IS NULL THEN 'unparsed'
                WHEN pos >= len(elements) THEN 'missing' WHEN is_valid THEN 'ok' ELSE 'invalid' END AS tag_status,
           coalesce(len(elements) <> len(review_ids), false) AS count_mismatch,
           is_valid AND NOT count_mismatch AS usable
    FROM (SELECT *, {HAS_VALID_LABELS} AS is_valid FROM (SELECT *, {_STRING_FIELDS} FROM sent))
)"""

# The validated tag that the keyword rules assign to each text in the feed or the warehouse.
KEYWORD_TAGS = f"""
first_rules AS (
    SELECT asked, (SELECT min(rule_no) FROM keyword_rules WHERE contains(asked, phrase)) AS rule_no
    FROM (SELECT coalesce(raw_text, '') AS asked FROM raw_feedback UNION SELECT raw_text FROM feedback)
),
keyword_tags AS (
    SELECT asked, {TAG_OR_FALLBACK}, if(is_valid, 'ok', 'invalid') AS tag_status
    FROM (SELECT *, {HAS_VALID_LABELS} AS is_valid FROM first_rules LEFT JOIN keyword_rules USING (rule_no))
)"""

ASSIGN_BATCHES = """
SELECT feed_seq, review_id, place // 10 AS batch_no, (place % 10)::INT AS pos,
       count(*) OVER (PARTITION BY place // 10)::INT AS n_items
FROM (SELECT *, row_number() OVER (ORDER BY feed_seq) - 1 AS place FROM raw_feedback)
"""

BUILD_PROMPTS = f"""
SELECT batch_no, n_items, 'Classify these feedback items:' || chr(10) || chr(10) || string_agg(
           translate(concat(pos + 1, '. [', batches.review_id, '] ', raw_text), chr(10) || chr(13), '  '),
           chr(10) ORDER BY pos) AS prompt
FROM ({ASSIGN_BATCHES}) batches JOIN raw_feedback USING (feed_seq) GROUP BY batch_no, n_items
"""

CLASSIFY_BATCHES = f"""
SELECT batch_no, n_items, CASE WHEN batch_no % 50 = 0 THEN 3 WHEN batch_no % 7 = 0 THEN 2 ELSE 1 END AS attempts,
       if(attempts = 3, 'error', 'ok') AS outcome,
       if(attempts = 3, NULL, string_agg(coalesce(review_id, ''), ',' ORDER BY pos)) AS response
FROM ({ASSIGN_BATCHES}) GROUP BY batch_no, n_items
"""

EXTRACT_REPLY = f"WITH {REPLIES} SELECT call_id, reply FROM replies"

PARSE_TAGS = f"""
WITH {REPLIES}
SELECT call_id, pos, coalesce(json_type(element) = 'OBJECT', false) AS is_object, {_STRING_FIELDS}
FROM (SELECT call_id, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos FROM replies)
"""

ALIGN_TAGS = f"WITH {ALIGNED} SELECT * EXCLUDE (called_at, model_name, latency_ms, usable) FROM aligned"

VALIDATE_TAGS = f"""
SELECT DISTINCT load_seq, review_id, is_valid, {TAG_OR_FALLBACK}
FROM (SELECT *, {HAS_VALID_LABELS} AS is_valid FROM tagged_feedback)
"""

DEFAULT_INVALID_TAGS = f"""
SELECT review_id, {TAG_OR_FALLBACK}, tagged_at FROM (SELECT *, {HAS_VALID_LABELS} AS is_valid FROM feedback_tags)
"""

SUMMARY_LOOKUP = """
SELECT review_id, root_cause, coalesce(cause_summaries.summary, 'General feedback.') AS summary
FROM feedback_tags LEFT JOIN cause_summaries USING (root_cause)
"""

RESUME_TAGGING = f"""
WITH {ALIGNED}, {KEYWORD_TAGS}, {LATEST_FEED},
saved AS (
    FROM aligned WHERE usable QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY call_id DESC, pos DESC) = 1
)
SELECT review_id, sentiment, root_cause, urgency, summary, 'saved' AS origin
FROM saved SEMI JOIN latest USING (review_id)
UNION ALL
SELECT review_id, sentiment, root_cause, urgency, summary, 'new'
FROM latest ANTI JOIN saved USING (review_id) JOIN keyword_tags ON asked = coalesce(raw_text, '')
"""

TAG_DISTINCT_TEXTS = f"""
WITH {KEYWORD_TAGS}
SELECT feed_seq, review_id, min(feed_seq) OVER (PARTITION BY asked) AS sent_seq,
       count(*) OVER (PARTITION BY asked) AS n_copies, sentiment, root_cause, urgency, summary
FROM raw_feedback JOIN keyword_tags ON asked = coalesce(raw_text, '')
"""

RETRY_QUEUE = f"""
WITH {ALIGNED}
SELECT review_id, count(*) OVER same_id AS times_sent, call_id AS last_call_id, called_at AS last_called_at,
       if(count_mismatch, 'count_mismatch', tag_status) AS last_problem
FROM aligned WHERE review_id IS NOT NULL
WINDOW same_id AS (PARTITION BY review_id)
QUALIFY NOT bool_or(usable) OVER same_id AND row_number() OVER (same_id ORDER BY call_id DESC, pos DESC) = 1
"""

STALE_TAGS = """
SELECT review_id, feed_seq, edited_at, tagged_at, root_cause, raw_text AS old_text, new_text
FROM (
    SELECT review_id, feed_seq, raw_text AS new_text,
           min(received_at) OVER (PARTITION BY review_id, raw_text) AS edited_at
    FROM raw_feedback WHERE raw_text IS NOT NULL QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY review_id)
)
JOIN feedback USING (review_id) JOIN feedback_tags USING (review_id)
WHERE new_text <> raw_text AND edited_at > coalesce(tagged_at, created_at)
"""

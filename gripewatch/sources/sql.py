"""Independent DuckDB SQL reference implementations of the feed validation rules and source queries, used in tests."""

HAS_VALID_TIME = r"""coalesce(
    regexp_full_match(created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND created_at >= '0001' AND try_cast(created_at AS TIMESTAMP) IS NOT NULL, false)"""
IS_VALID = (
    f"review_id || source || product || raw_text IS NOT NULL AND {HAS_VALID_TIME}"
)
IS_LOADABLE = f"sentiment || root_cause || urgency IS NOT NULL AND {IS_VALID}"

LATEST_FEED = """
latest AS (
    FROM raw_feedback WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY feed_seq DESC) = 1
)"""

NUMBERED_FEED = """
SELECT row_number() OVER (ORDER BY feed_seq) AS record_no, * REPLACE (date_trunc('second', received_at) AS received_at)
FROM raw_feedback
"""

CHRONOLOGICAL = "SELECT * FROM feedback ORDER BY created_at, review_id"

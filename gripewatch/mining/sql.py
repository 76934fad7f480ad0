"""Independent DuckDB SQL implementations of the text-mining queries, used in tests to validate the Spark results."""

from gripewatch.analytics.sql import ENRICHED, IN_BASELINE, IS_RECENT
from gripewatch.quality.sql import LOWER_TEXT

WORD_OCCURRENCES = rf"""
{ENRICHED},
uses AS (
    SELECT root_cause, created_at, day, unnest(list_distinct(regexp_extract_all({LOWER_TEXT}, '\pL+'))) AS word
    FROM enriched
)"""

CAUSE_KEYWORDS = f"""
WITH {WORD_OCCURRENCES},
sizes AS (SELECT root_cause, count(*) AS size, sum(count(*)) OVER () - count(*) AS other_size FROM enriched GROUP BY 1),
counts AS (
    SELECT root_cause, word, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY word) - count(*) AS other_rows
    FROM uses GROUP BY root_cause, word
)
SELECT root_cause,
       row_number() OVER (
           PARTITION BY root_cause ORDER BY n_rows * greatest(other_size, 1) - other_rows * size DESC, word
       )::INT AS place,
       word, n_rows, n_rows / size AS share, other_rows / greatest(other_size, 1) AS other_share
FROM counts JOIN sizes USING (root_cause) WHERE n_rows >= 3 AND share > other_share QUALIFY place <= 25
"""

EMERGING_TERMS = f"""
WITH {WORD_OCCURRENCES},
sizes AS (
    SELECT root_cause, count(*) FILTER ({IS_RECENT}) AS r, count(*) FILTER ({IN_BASELINE}) AS b
    FROM enriched GROUP BY ALL
),
counts AS (
    SELECT root_cause, word, count(*) FILTER ({IS_RECENT}) AS n_recent, count(*) FILTER ({IN_BASELINE}) AS n_baseline
    FROM uses GROUP BY ALL
),
lifts AS (SELECT *, n_recent * (b + 1) / (r * (n_baseline + 1)) AS lift FROM counts JOIN sizes USING (root_cause))
SELECT root_cause, row_number() OVER (PARTITION BY root_cause ORDER BY lift DESC, n_recent DESC, word)::INT AS place,
       word, n_recent, n_baseline, lift
FROM lifts WHERE n_recent >= 3 QUALIFY place <= 20
"""

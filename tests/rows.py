"""Builders for small test tables. All feedback and model responses here are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gripewatch import schemas
from gripewatch.extract import EXTRACTION_PERIODS, TABLE_SCHEMAS
from gripewatch.operators.small_tables import small_table
from gripewatch.tagging.hand_labels import STANDARD_SUMMARIES
from gripewatch.taxonomy import STANDARD_TAXONOMY

Record = dict[str, Any]

PERIODS = EXTRACTION_PERIODS
AS_OF = PERIODS.as_of

ITEM = {
    "created_at": AS_OF,
    "source": "ticket",
    "product": "Ledger",
    "raw_text": "Please refund me.",
}
TAG = {
    "sentiment": "negative",
    "root_cause": "billing",
    "urgency": "high",
    "summary": "Wants money back.",
}
OTHER_TAG = {
    "sentiment": "neutral",
    "root_cause": "performance",
    "urgency": "medium",
    "summary": None,
}

RULES = [
    {"rule_no": 9, "phrase": "slow", **OTHER_TAG},
    {"rule_no": 2, "phrase": "refund", **TAG},
    {"rule_no": 5, "phrase": "tax", **TAG, "root_cause": "pricing"},
    {"rule_no": 11, "phrase": "FB-", **TAG, "root_cause": "integration"},
    {"rule_no": 12, "phrase": "遅い", **OTHER_TAG, "summary": 'Says "遅い".'},
]
SETTINGS = {
    "taxonomy": [
        {"tag_field": label, "tag_value": value}
        for label in schemas.LABEL_COLUMNS
        for value in STANDARD_TAXONOMY.values(label)
    ],
    "cause_summaries": [
        {"root_cause": cause, "summary": text}
        for cause, text in STANDARD_SUMMARIES.items()
    ],
    "keyword_rules": RULES,
    "burst_templates": [
        {
            "template_no": 4,
            "template_text": "{product} billed {product} twice.",
            "source": "ticket",
            **TAG,
        },
        {
            "template_no": 7,
            "template_text": "The fee is wrong.",
            "source": "review",
            **TAG,
            "urgency": "medium",
        },
        {
            "template_no": 8,
            "template_text": "{product} crawls.",
            "source": "review",
            **OTHER_TAG,
        },
    ],
}

_ENRICHED_SCHEMA = StructType([*schemas.FEEDBACK, *schemas.FEEDBACK_TAGS[1:]])


def write_extract(directory: Path, **tables: Sequence[Record]) -> str:
    """Write the given tables as an extract. Omitted settings tables use defaults; other omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            directory / f"{name}.parquet",
            tables.get(name, SETTINGS.get(name, [])),
            schema,
        )
    return str(directory)


def write_parquet(path: Path, records: Sequence[Record], schema: StructType) -> None:
    """Write a single Parquet file without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def make_stored_records(overrides: Iterable[Record]) -> list[Record]:
    """Build one tagged record per override, starting from default values and a unique ID."""
    return [
        {"review_id": f"FB-{i:05d}", **ITEM, **TAG, "tagged_at": None, **fields}
        for i, fields in enumerate(overrides)
    ]


def make_incoming_records(overrides: Iterable[Record]) -> list[Record]:
    """Build raw or tagged feed records like `make_stored_records`, with sequence numbers in input order."""
    hand_labels = {
        name: TAG[label] for label, name in schemas.HAND_LABEL_COLUMNS.items()
    }
    defaults = {
        "received_at": AS_OF,
        "delivered_at": AS_OF,
        "created_at": str(AS_OF),
        **hand_labels,
    }
    return make_stored_records(
        {"feed_seq": 10 * i, "load_seq": 10 * i, **defaults, **fields}
        for i, fields in enumerate(overrides)
    )


def enriched(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    """Build an enriched feedback DataFrame, including `tagged_at`."""
    return small_table(spark, make_stored_records(overrides), _ENRICHED_SCHEMA)


def stored(
    spark: SparkSession, overrides: Iterable[Record]
) -> tuple[DataFrame, DataFrame]:
    """Build a feedback DataFrame and the matching tags DataFrame."""
    records = make_stored_records(overrides)
    return small_table(spark, records, schemas.FEEDBACK), small_table(
        spark, records, schemas.FEEDBACK_TAGS
    )


def feed(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    """Build a raw feed DataFrame."""
    return small_table(spark, make_incoming_records(overrides), schemas.RAW_FEEDBACK)


def tagged(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    """Build a DataFrame of tagged feedback ready to load."""
    return small_table(spark, make_incoming_records(overrides), schemas.TAGGED_FEEDBACK)


def make_series_records(
    daily_counts: Sequence[int], recent_count: int, **columns: Any
) -> list[Record]:
    """Build records matching `daily_counts` from the baseline start, plus `recent_count` in the recent window."""
    start = datetime.combine(PERIODS.baseline_start, datetime.min.time()) + timedelta(
        hours=12
    )
    baseline_records = [
        {"created_at": start + timedelta(days=day), **columns}
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    return baseline_records + [{"created_at": AS_OF, **columns}] * recent_count


def response(*texts: str, **fields: Any) -> str:
    """Build a JSON response body with one text block per entry in `texts`."""
    return json.dumps(
        {"content": [{"type": "text", "text": text} for text in texts], **fields}
    )


def make_call_records(overrides: Iterable[Record]) -> list[Record]:
    """Build one call log record per override, defaulting to a successful call for three items."""
    base = {
        "called_at": AS_OF,
        "model_name": "m",
        "review_ids": ["a", "b", "c"],
        "http_status": 200,
        "latency_ms": 5,
    }
    return [
        {
            "call_id": i,
            **base,
            "response_body": response(json.dumps([TAG] * 3)),
            **fields,
        }
        for i, fields in enumerate(overrides)
    ]


def calls(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    """Build a model call log DataFrame."""
    return small_table(spark, make_call_records(overrides), schemas.MODEL_CALLS)


def extract_words(text: str) -> list[str]:
    """Tokenize text into lowercase words without Spark."""
    return regex.findall(r"\p{L}+", text.lower())


def jaccard(left: frozenset[str], right: frozenset[str]) -> float:
    """Return the Jaccard similarity of two word sets, or 0 if both are empty."""
    return len(left & right) / max(len(left | right), 1)

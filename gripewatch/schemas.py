"""Declared schemas of the tables that the library reads and writes. Times are UTC, stored without a zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRINGS = ArrayType(STRING)
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

FEEDBACK_COLUMNS = ("review_id", "created_at", "source", "product", "raw_text")
LABEL_COLUMNS = ("sentiment", "root_cause", "urgency")
TAG_COLUMNS = (*LABEL_COLUMNS, "summary")
HAND_LABEL_COLUMNS = {label: f"true_{label}" for label in LABEL_COLUMNS}
TIME_ORDER = ("created_at", "review_id")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type, for unpacking into `schema_of`."""
    return dict.fromkeys(names, STRING)


FEEDBACK = schema_of(
    review_id=STRING, created_at=TIME, source=STRING, product=STRING, raw_text=STRING
)
FEEDBACK_TAGS = schema_of(
    review_id=STRING, **text_columns(*TAG_COLUMNS), tagged_at=TIME
)

# Incoming rows keep created_at as the raw source string until they have been validated.
RAW_FEEDBACK = schema_of(
    feed_seq=LONG,
    received_at=TIME,
    **text_columns(*FEEDBACK_COLUMNS, *HAND_LABEL_COLUMNS.values()),
)
TAGGED_FEEDBACK = schema_of(
    load_seq=LONG, delivered_at=TIME, **text_columns(*FEEDBACK_COLUMNS, *TAG_COLUMNS)
)
FEED_FILES = schema_of(file_name=STRING, csv_text=STRING)

MODEL_CALLS = schema_of(
    call_id=LONG,
    called_at=TIME,
    model_name=STRING,
    review_ids=STRINGS,
    http_status=INT,
    latency_ms=INT,
    response_body=STRING,
)

TAXONOMY = schema_of(tag_value=STRING, tag_field=STRING)
CAUSE_SUMMARIES = schema_of(root_cause=STRING, summary=STRING)
KEYWORD_RULES = schema_of(rule_no=LONG, phrase=STRING, **text_columns(*TAG_COLUMNS))
BURST_TEMPLATES = schema_of(
    template_no=LONG, **text_columns("template_text", *LABEL_COLUMNS, "source")
)

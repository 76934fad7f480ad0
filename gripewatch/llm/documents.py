"""Document schema conventions and helpers shared by all corpus operators.

A document table has an integer `doc_id`, a `text` and any extra columns. Unless an operator says otherwise:

- Each input row produces one output row: the input columns, then the results. Empty input gives empty output.
- A result replaces an input column of the same name. All other columns pass through, regardless of name.
- Null text is treated as empty. Texts are never truncated.
- Documents are ordered by `doc_id`, with nulls last and ties broken by a hash of the text.
- Rows with the same id and text represent the same document: they get the same results, and neither
  counts as an earlier occurrence of the other.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

DOC_KEY = ["doc_no", "text_hash"]

_DOCUMENT_COLUMNS = ("doc_id", "text")
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def alias_passthrough_columns(
    df: DataFrame, used_cols: Sequence[str] = _DOCUMENT_COLUMNS
) -> DataFrame:
    """Alias columns not in `used_cols` to avoid name collisions. `restore_columns_with_results` reverses this."""
    return df.toDF(*_internal_column_names(df, used_cols))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Alias the passthrough columns and add the `DOC_KEY` columns that identify and order documents."""
    doc_no = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    key_cols = {"doc_no": doc_no, "text_hash": xxhash64(text_or_empty())}
    return alias_passthrough_columns(docs).withColumns(
        {"text": col("text").cast("string"), **key_cols}
    )


def restore_columns_with_results(
    rows: DataFrame,
    source_df: DataFrame,
    used_cols: Sequence[str] = _DOCUMENT_COLUMNS,
    /,
    **results: Column,
) -> DataFrame:
    """Select the columns of `source_df` from `rows` under their original names, followed by `results`.

    `rows` must be derived from `alias_passthrough_columns(source_df, used_cols)`.
    """
    restored_cols = [
        col(internal_name).alias(name)
        for internal_name, name in zip(
            _internal_column_names(source_df, used_cols), source_df.columns, strict=True
        )
        if name.lower() not in results
    ]
    return rows.select(
        *restored_cols, *(column.alias(name) for name, column in results.items())
    )


def _internal_column_names(df: DataFrame, used_cols: Sequence[str]) -> list[str]:
    return [
        name if name in used_cols else f"carried_{index}"
        for index, name in enumerate(df.columns)
    ]

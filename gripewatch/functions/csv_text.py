"""CSV parsing expressions. A field is quoted only if it starts with a quote, and backslashes are literal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_RECORD = rf'(?:{_FIELD},)*+(?:{_FIELD}|"{_QUOTED_CONTENT}\z)'


def records(text: Column) -> Column:
    """Split a file's contents into CSV records, dropping a leading byte-order mark and empty lines."""
    matches = regexp_extract_all(text, lit(rf"(?:\A\x{{FEFF}})?({_RECORD})\n?"), 1)
    return _remove_empty_parts(matches)


def lines(text: Column) -> Column:
    """Split text into non-empty lines."""
    return _remove_empty_parts(split(text, "\n"))


def has_unclosed_quote(text: Column) -> Column:
    """Check whether a record, or its leading lines, ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf"\A{_UNCLOSED_RECORD}")


def fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and dropping a trailing carriage return."""
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), stripped), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(stripped, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if a field returned by `fields` is quoted."""
    content = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def _remove_empty_parts(parts: Column) -> Column:
    return array_remove(array_remove(parts, ""), "\r")

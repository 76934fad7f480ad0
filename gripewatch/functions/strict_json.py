"""Strict parsing of untrusted JSON, built on `from_json`.

By default, `from_json` ignores trailing content after the first value and returns both `7` and `"7"` as the
string `7`. `parse` handles both cases and returns a *node*: the value's text with a marker prefixed to every
string in it. The other functions extract values from nodes and return null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

_MARKER = "'"
_END = "end"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column) -> Column:
    """Parse text into a node, returning null unless it is exactly one JSON value."""
    marked_text = regexp_replace(text, _STRING_LITERAL, f'"{_MARKER}$1')
    # The sentinel has no marker, so the input cannot spoof it. It is at index 1 only after exactly one value.
    nodes = elements(concat(lit("["), marked_text, lit(f',"{_END}"]')))
    return transform(array(nodes), lambda arr: when(get(arr, 1) == _END, get(arr, 0)))[
        0
    ]


def elements(node: Column) -> Column:
    """Return the elements of an array node as nodes, in order."""
    return from_json(node, "array<string>", _OPTIONS)


def members(node: Column, *keys: str) -> Column:
    """Extract `keys` from an object as a struct of nodes. Keys are case-sensitive; duplicates keep the last value."""
    marked_fields = ", ".join(f"`{_MARKER}{key}`: string" for key in keys)
    output_fields = ", ".join(f"`{key}`: string" for key in keys)
    return from_json(node, f"struct<{marked_fields}>", _OPTIONS).cast(
        f"struct<{output_fields}>"
    )


def is_object(node: Column) -> Column:
    """Check whether a node is a JSON object. Never returns null."""
    return coalesce(node.startswith("{"), lit(False))


def as_string(node: Column) -> Column:
    """Return the unescaped value of a string node."""
    return when(node.startswith(_MARKER), substr(node, lit(2)))


def as_integer(node: Column) -> Column:
    """Return the value of a number node that has no fractional part or exponent."""
    return when(node.rlike(r"\A-?\d+\z"), node.try_cast("decimal(38,0)"))

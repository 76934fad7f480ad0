"""Column expressions for cleaning, tokenizing and hashing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
)

# Every character with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def replace_newlines(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def display_name(label: Column | str) -> Column:
    """Format a label for display by replacing underscores with spaces."""
    return translate(label, "_", " ")


def wording(text: Column | str) -> Column:
    """Lowercase the text and normalize whitespace so that duplicates match regardless of case and spacing."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def count_tokens(text: Column | str) -> Column:
    """Count whitespace-separated tokens, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^ \t\r\n]+"))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words (runs of Unicode letters), preserving order."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"\p{L}+"), 0)


def distinct_words(text: Column | str) -> Column:
    """Tokenize the text with `words` and remove duplicates."""
    return array_distinct(words(text))


def phrases(tokens: Column, n: int) -> Column:
    """Return all n-grams of `n` consecutive tokens, joined by single spaces."""
    ngram_pattern = rf"(?=([^ ]++(?: [^ ]++){{{n - 1}}}))[^ ]++ ?"
    return regexp_extract_all(array_join(tokens, " "), lit(rf"\G{ngram_pattern}"), 1)


def fingerprint(*values: Column | str) -> Column:
    """Hash values to a compact 32-byte SHA-256 key for joins and state. Null and empty strings hash differently."""
    fields = [
        (col(value) if isinstance(value, str) else value).alias(f"_{i}")
        for i, value in enumerate(values)
    ]
    options = {
        "ignoreNullFields": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return unhex(sha2(to_json(struct(*fields), options), 256))

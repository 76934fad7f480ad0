"""Tests for column expressions."""

import json
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from gripewatch.functions import strict_json, text, times
from gripewatch.functions.proportions import Proportions
from gripewatch.functions.stats import Moments
from gripewatch.functions.word_sets import similarity, similarity_bound, build_sketch
from gripewatch.operators.small_tables import small_table
from gripewatch.schemas import LONG, STRING, STRINGS, TIME, schema_of
from tests.awkward import INVALID_TIMESTAMPS, TEXTS
from tests.rows import jaccard, extract_words

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.text()
    | st.text("\"\\'{[, e"),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["k", "K", "'k"]), children),
    max_leaves=6,
)


def evaluate(spark, expression, values, data_type=STRING):
    df = small_table(
        spark, [{"value": value} for value in values], schema_of(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


def test_parse_time_accepts_only_valid_timestamps_in_canonical_format(spark):
    valid = ["2024-02-29 23:59:59", "2025-03-09 02:30:00", "1970-01-01 00:00:00"]
    parsed = evaluate(
        spark, times.parse_time("value"), [*valid, *INVALID_TIMESTAMPS, None]
    )
    assert parsed == [datetime.fromisoformat(value) for value in valid] + [None] * (
        len(INVALID_TIMESTAMPS) + 1
    )


def test_epoch_hour_rounds_down_before_1970_and_at_dst_transitions(spark):
    inputs = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
    ]
    hours = evaluate(
        spark, times.from_epoch_hour(times.to_epoch_hour(col("value"))), inputs, TIME
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in inputs]


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime.now(UTC))


def test_tokens_and_ngrams_cover_entire_text(spark):
    texts = [*TEXTS, "one two", "One, two; 3 three-four one two three"]
    expected = [extract_words(value) for value in texts]
    assert evaluate(spark, text.words("value"), texts) == expected
    trigrams = [
        [" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
        for tokens in expected
    ]
    assert evaluate(spark, text.phrases(text.words("value"), 3), texts) == trigrams


def test_fingerprint_distinguishes_column_boundaries_nulls_and_empty_strings(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("", "ab"),
        (None, None),
    ]
    df = small_table(
        spark, [{"x": x, "y": y} for x, y in pairs * 2], schema_of(x=STRING, y=STRING)
    )
    assert df.select(text.fingerprint("x", "y")).distinct().count() == len(pairs)


def test_strict_json_returns_null_for_malformed_input(spark):
    # Synthetic examples of malformed JSON.
    malformed = [
        "",
        "[1] x",
        "[1][2]",
        "[1],",
        "[1],2",
        "[1]]",
        '[1],"end"]',
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        '["a\tb"]',
        '"a',
    ]
    assert evaluate(spark, strict_json.parse(col("value")), [*malformed, None]) == [
        None
    ] * (len(malformed) + 1)


@few_examples
@given(st.lists(json_values, min_size=40, max_size=60), st.booleans())
def test_json_nodes_preserve_type_and_value(spark, values, ascii_only):
    node = strict_json.elements(strict_json.parse(col("value")))[0]
    extracted = struct(
        strict_json.is_object(node),
        strict_json.as_string(node),
        strict_json.as_integer(node),
        strict_json.as_string(strict_json.members(node, "k")["k"]),
    )

    def of_type(expected_type, value):
        return value if type(value) is expected_type else None

    documents = [json.dumps([value], ensure_ascii=ascii_only) for value in values]
    expected = [
        (
            isinstance(val, dict),
            of_type(str, val),
            of_type(int, val),
            of_type(str, (of_type(dict, val) or {}).get("k")),
        )
        for val in values
    ]
    assert evaluate(spark, extracted, documents) == expected


def test_constant_counts_have_zero_stddev_across_partitions(spark):
    counts_df = spark.range(22, numPartitions=2).select(lit(15).cast("long").alias("n"))
    moments = Moments.of_rows(col("n"))
    stats_df = counts_df.agg(
        moments.mean, moments.stddev, moments.z_score(lit(32)), moments.varies
    )
    assert tuple(stats_df.first()) == (15, 0, None, False)


def test_threshold_comparison_is_exact_for_large_counts(spark):
    counts = [10**11, 3 * 10**11]
    moments = Moments.of_rows(col("value"))
    boundary_count = 6 * 10**11
    exceeded = array(
        *(
            moments.exceeded_by(lit(boundary_count + offset), 2, Fraction(3, 2))
            for offset in (0, 1)
        )
    )
    assert evaluate(spark, exceeded, counts, LONG) == [[False, True]]


def test_two_proportion_z_threshold_is_exclusive(spark):
    def exceeds_threshold(*counts):
        return Proportions(*(lit(n).cast("long") for n in counts)).z_exceeds(2)

    large_n = 10**11
    df = spark.range(1).select(
        exceeds_threshold(1, 1, 0, 3),
        exceeds_threshold(1, 1, 0, 4),
        exceeds_threshold(large_n, large_n, large_n, 2 * large_n),
    )
    assert tuple(df.first()) == (False, True, True)


@few_examples
@given(
    st.lists(
        st.tuples(
            *[st.frozensets(st.text("abc", min_size=1, max_size=4), min_size=1)] * 2
        ),
        min_size=30,
    )
)
def test_sketch_gives_upper_bound_on_jaccard_similarity(spark, pairs):
    df = small_table(
        spark,
        [{"a": list(a), "b": list(b)} for a, b in pairs],
        schema_of(a=STRINGS, b=STRINGS),
    )
    sketches = {
        sketch_col: struct(
            *(field.alias(name) for name, field in build_sketch(col(words_col)).items())
        )
        for sketch_col, words_col in (("x", "a"), ("y", "b"))
    }
    result_df = df.withColumns(sketches).select(
        similarity(col("a"), col("b")), similarity_bound("x", "y")
    )
    for (a, b), (exact, bound) in zip(pairs, result_df.collect()):
        assert exact == jaccard(a, b) <= bound

"""Test general-purpose operators against Python reference implementations."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from gripewatch.operators.components import connected_components
from gripewatch.operators.joins import add_to_totals, salted_join, split_by_bloom_filter
from gripewatch.operators.numbering import number_rows
from gripewatch.operators.runs import number_runs
from gripewatch.operators.small_tables import collect_small, small_table
from gripewatch.schemas import LONG, STRING, schema_of
from tests.brute_force import find_connected_components
from tests.compare import as_tuples

KEYED_SCHEMA = schema_of(key=STRING, n=LONG)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    values = Random(1).sample(range(-(10**15), 10**15), 500)
    df = small_table(
        spark, [{"n": value} for value in values], KEYED_SCHEMA
    ).repartition(partitions)
    numbered_df, total = number_rows(df, [desc("n")])
    assert total == 500
    assert sorted(as_tuples(numbered_df, "row_no", "n")) == list(
        enumerate(sorted(values, reverse=True))
    )


@pytest.mark.usefixtures("many_tasks")
def test_run_numbers_continue_across_partitions_of_a_hot_key(spark):
    rng = Random(2)
    keys = ["hot"] * 6 + ["steady", "a", "b"]
    rows = [(rng.choice(keys), n * n, rng.choice("xxxxy")) for n in range(600)]
    rows = [(key, n, "x" if key == "steady" else value) for key, n, value in rows]
    expected = [
        (n, run_no, index == 0)
        for _, key_rows in groupby(sorted(rows), lambda row: row[0])
        for run_no, (_, run) in enumerate(groupby(key_rows, lambda row: row[2]), 1)
        for index, (_, n, _) in enumerate(run)
    ]
    schema = schema_of(key=STRING, n=LONG, value=STRING)
    numbered_df = number_runs(
        small_table(spark, [dict(zip(schema.names, row)) for row in rows], schema),
        "key",
        "n",
        "value",
    )
    assert sorted(as_tuples(numbered_df, "n", "run_no", "starts_run")) == sorted(
        expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_salted_join_distributes_hot_key_without_losing_matches(spark):
    keys = ["hot"] * 400 + [f"k{i}" for i in range(50)]
    df = small_table(
        spark, [{"key": key, "n": i} for i, key in enumerate(keys)], KEYED_SCHEMA
    ).toDF("key", "id")
    counts_df = small_table(
        spark,
        [{"key": key, "n": n} for key, n in Counter(keys[:-1]).items()],
        KEYED_SCHEMA,
    )
    joined_df = salted_join(
        df, counts_df, "key", sizes=counts_df, spread_by="id", rows_per_salt=10
    )
    actual = as_tuples(
        joined_df.withColumn("task", spark_partition_id()), "id", "n", "task"
    )
    assert sorted(row[:2] for row in actual) == [
        (i, keys.count(key)) for i, key in enumerate(keys[:-1])
    ]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 200


@pytest.mark.parametrize("edges_per_task", [25, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(3)
    edges = [("s", f"chain{i}", f"chain{i + 1}") for i in range(90)]
    edges += [("s", "hub", f"spoke{i}") for i in range(60)]
    edges += [
        ("t", f"n{rng.randrange(80)}", f"n{rng.randrange(80)}") for _ in range(45)
    ]
    schema = schema_of(scope=STRING, a=STRING, b=STRING)
    edges_df = small_table(
        spark, [dict(zip(schema.names, edge)) for edge in edges], schema
    )
    actual = (
        connected_components(edges_df, edges_per_task)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert all(component in nodes for component, nodes in actual)
    expected = find_connected_components(
        {node for edge in edges for node in edge[1:]}, [edge[1:] for edge in edges]
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


def test_add_to_totals_returns_only_incremented_keys(spark):
    totals_df = small_table(
        spark, [{"key": "a", "n": 5}, {"key": "b", "n": 1}], KEYED_SCHEMA
    )
    deltas_df = small_table(
        spark,
        [{"key": "a", "n": -2}, {"key": "c", "n": 1}, {"key": "c", "n": 3}],
        KEYED_SCHEMA,
    )
    assert sorted(as_tuples(add_to_totals(totals_df, deltas_df, ["key"]))) == [
        ("a", 3),
        ("c", 4),
    ]


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 rows of numbers"):
        collect_small(spark.range(4), "numbers", limit=3)


@pytest.mark.parametrize(("n_words", "most_doubtful"), [(1, 2002), (1000, 110)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, n_words, most_doubtful
):
    records = [
        {"key": key, "n": n}
        for n, key in enumerate([*map(str, range(2000)), "0", None])
    ]
    df, other_df = (
        small_table(spark, rows, KEYED_SCHEMA) for rows in (records, records[:100])
    )
    unmatched, candidates = map(
        as_tuples, split_by_bloom_filter(df, other_df, ["key"], n_words)
    )
    assert Counter(unmatched + candidates) == Counter(as_tuples(df))
    assert not {key for key, _ in unmatched} & set(map(str, range(100)))
    assert len(candidates) <= most_doubtful

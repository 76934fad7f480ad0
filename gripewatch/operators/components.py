"""Connected components of a graph represented as an edge list."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gripewatch.operators.joins import salted_join
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every `node` that has an edge with its `component`, identified by one of the component's node ids.

    Each edge connects ids `a` and `b` within a `scope`, and components must not span scopes. While any scope exceeds
    `edges_per_task`, the graph is reduced by local contraction (Łącki, Mirrokni and Włodarczyk, 2018), which takes a
    logarithmic number of iterations. The scopes are then solved locally, in parallel.
    """
    edges = materialize(edges.select("scope", "a", "b"))
    contractions = []
    while True:
        max_scope_edges, total_edges = (
            edges.groupBy("scope").count().agg(F.max("count"), F.sum("count")).first()
        )
        if not total_edges or max_scope_edges <= edges_per_task:
            break
        contractions.append(materialize(_choose_leaders(edges, seed=len(contractions))))
        edges = materialize(_contract(edges, contractions[-1]))

    ship_package(edges.sparkSession)
    hash_bucket = pmod(
        xxhash64("scope"), lit((total_edges or 0) // edges_per_task + 1)
    ).alias("share")
    output_schema = edges.select(
        col("a").alias("node"), col("a").alias("component")
    ).schema
    components = materialize(
        edges.groupBy(hash_bucket).applyInPandas(_local_components, output_schema)
    )
    for leaders in reversed(contractions):
        components = materialize(merge_components(leaders, components))
    return components


def merge_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel each `component` that appears as a `node` in `merges` with the component it was merged into."""
    label_mapping = merges.select(
        col("node").alias("component"), col("component").alias("_merged")
    )
    joined = salted_join(df, label_mapping, "component", spread_by="node", how="left")
    return joined.withColumn("component", coalesce("_merged", "component")).select(
        *df.columns
    )


def union_trees(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Run in-memory union-find and return each node's root. `endpoints` holds the edges as two rows of node indices.

    Each tree is attached to its lowest neighbouring root and path-compressed, until no edge spans two trees.
    """
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    priority_a, priority_b = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority_a, priority_b).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        degrees = edges.groupBy(endpoint).agg(count("*").alias("n"))
        with_leaders = salted_join(
            with_leaders,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            sizes=degrees,
            spread_by=other_endpoint,
        )
    leader_cols = ("leader_a", "leader_b")
    cross_edges = with_leaders.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(
        "scope", least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    ).distinct()


def _local_components(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    roots = union_trees(np.arange(len(nodes)), codes.reshape(2, -1))
    return pd.DataFrame({"node": nodes, "component": nodes[roots]})

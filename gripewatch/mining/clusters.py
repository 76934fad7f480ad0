"""Cluster similar texts as connected components of a similarity graph, without materializing all its edges.

Identical word sets are deduplicated into one node. Each shard (see `Shards`) is clustered independently, which is
exact for scopes that fit in one shard. For a split scope, overlapping shard clusters are merged, and a final pass
finds the missing edges between components to make the result exact. That pass uses prefix filtering: two texts can
only match if they share one of their rarest words (Bayardo, Ma and Srikant, 2007). For each such word, a text is
checked against each larger cluster's aggregate sketch, and compared with its members only if a match is possible.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gripewatch.analytics.periods import Periods
from gripewatch.functions import word_sets
from gripewatch.functions.text import distinct_words, fingerprint
from gripewatch.mining.shards import Shards, WordIndex, for_each_shard
from gripewatch.operators.components import (
    connected_components,
    union_trees,
    merge_components,
)
from gripewatch.operators.joins import salted_join
from gripewatch.operators.ranking import top_per_group
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import BINARY, STRING, schema_of

MIN_SIMILARITY = 0.5
ROWS_PER_SHARD = 5000

_PROBES_PER_CLUSTER_PAIR = 8


def complaint_clusters(enriched: DataFrame, periods: Periods) -> DataFrame:
    """Cluster the negative items in the pain window by text similarity, per product and root cause."""
    complaints = periods.pain_window(enriched).filter(col("sentiment") == "negative")
    return cluster_by_text_similarity(complaints, ["product", "root_cause"])


def cluster_by_text_similarity(
    items: DataFrame, group_cols: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Assign each item a `cluster_id` (the lowest id in the cluster), `cluster_size` and `first_seen`."""
    tokenized = items.select(
        "review_id",
        *group_cols,
        "created_at",
        distinct_words("raw_text").alias("words"),
    )
    labelled = with_component(tokenized, group_cols, rows_per_shard)
    clusters = materialize(
        labelled.groupBy("component").agg(
            F.min("review_id").alias("cluster_id"),
            count("*").alias("n"),
            F.min("created_at").alias("first_seen"),
        )
    )
    with_stats = salted_join(
        labelled, clusters, "component", sizes=clusters, spread_by="review_id"
    )
    return with_stats.select(
        "review_id",
        *group_cols,
        "cluster_id",
        col("n").alias("cluster_size"),
        "first_seen",
    )


def with_component(
    df: DataFrame, group_cols: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Replace the `words` column (distinct words) with a `component` cluster label. Requires a `review_id` column.

    Two rows share an edge if they match on `group_cols` and their word similarity is at least `MIN_SIMILARITY`.
    An item with no words forms a singleton cluster.
    """
    singleton_key = when(size("words") == 0, col("review_id"))
    key_cols = {
        "scope": fingerprint(*group_cols),
        "node": base64(fingerprint(*group_cols, sort_array("words"), singleton_key)),
    }
    members = materialize(df.withColumns(key_cols))
    nodes = materialize(
        members.groupBy("node", "scope", sort_array("words").alias("words")).count()
    )
    components = _components(nodes.drop("count"), rows_per_shard)
    sizes = nodes.select("node", col("count").alias("n"))
    return salted_join(
        members, components, "node", sizes=sizes, spread_by="review_id"
    ).drop("words", *key_cols)


def rare_word_postings(nodes: DataFrame, rows_per_part: int) -> DataFrame:
    """Return a posting for each of a node's rarest words that also occurs in another component.

    `nodes` must be materialized. A `block` is a (scope, word) blocking key. Words are ranked by the number of
    cross-component pairs that share them, so words unique to a cluster come first, which prunes most comparisons.
    """
    sizes = materialize(nodes.groupBy("component").agg(count("*").alias("n")))
    postings = (
        salted_join(nodes, sizes, "component", sizes=sizes, spread_by="node")
        .withColumns({"size": col("n"), **word_sets.build_sketch(col("words"))})
        .withColumn(
            "block", explode(transform("words", lambda word: xxhash64("scope", word)))
        )
        .select("node", "component", "size", "block", *word_sets.SKETCH_COLUMNS)
    )
    cross_component_pairs = F.sum("count") ** 2 - F.sum(col("count") ** 2)
    blocks = materialize(
        postings.groupBy("block", "component")
        .count()
        .groupBy("block")
        .agg(
            F.sum("count").alias("n"),
            cross_component_pairs.alias("pairs"),
            count("*").alias("n_components"),
        )
    )
    prefix_length = col("n_words") - ceil(col("n_words") * MIN_SIMILARITY) + 1
    return materialize(
        salted_join(postings, blocks, "block", sizes=blocks, spread_by="node")
        .withColumn(
            "rarity",
            row_number().over(Window.partitionBy("node").orderBy("pairs", "block")),
        )
        .filter((col("rarity") <= prefix_length) & (col("n_components") > 1))
        .select(*postings.columns, ceil(col("n") / rows_per_part).alias("parts"))
    )


def find_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Pair each posting with every larger `target` component whose `n_members` in that block may contain a match.

    The join key includes a size bucket, so members of a large component are never compared with the many small ones.
    """
    size_bucket = floor(log2("size") / 2)
    sketches = postings.groupBy("block", "parts", "component", "size").agg(
        count("*").alias("n_members"), *word_sets.aggregate_sketches()
    )
    max_bucket = postings.agg(F.max(size_bucket)).first()[0] or 0
    probe_buckets = explode(sequence(size_bucket, lit(max_bucket)))
    probes = postings.withColumn("level", probe_buckets).withColumn(
        "part", _hash_salt()
    )
    targets = sketches.withColumn("level", size_bucket).withColumn(
        "part", _explode_salts()
    )
    is_larger = struct("g.size", "g.component") > struct("x.size", "x.component")
    return (
        targets.alias("g")
        .join(probes.alias("x").hint("merge"), ["block", "part", "level"])
        .filter(
            is_larger & (word_sets.group_similarity_bound("x", "g") >= MIN_SIMILARITY)
        )
        .select(
            "block",
            *(
                f"x.{name}"
                for name in ("node", "component", "size", *word_sets.SKETCH_COLUMNS)
            ),
            col("g.component").alias("target"),
            col("g.size").alias("target_size"),
            "n_members",
        )
    )


def _components(nodes: DataFrame, rows_per_shard: int) -> DataFrame:
    """Map each `node` to its `component`."""
    shards = Shards.of(nodes, rows_per_shard)
    edge_schema = schema_of(scope=BINARY, a=STRING, b=STRING)
    star_edges = materialize(
        for_each_shard(shards.rows, ["scope", "shard"], _cluster_shard, edge_schema)
    )
    if shards.split is None:
        return star_edges.drop("scope").toDF("node", "component")

    unsplit_components = (
        star_edges.join(shards.split, "scope", "left_anti")
        .drop("scope")
        .toDF("node", "component")
    )
    partial_components = connected_components(
        star_edges.join(shards.split, "scope", "left_semi")
    )
    missing_edges = _find_missing_edges(
        materialize(nodes.join(partial_components, "node")), rows_per_shard
    )
    return materialize(
        unsplit_components.union(
            merge_components(partial_components, connected_components(missing_edges))
        )
    )


def _cluster_shard(shard: pa.Table) -> list:
    """Return an edge from each node `a` to the root `b` (first node) of its cluster within the shard."""
    roots = np.arange(shard.num_rows)
    for row_ids, similarities in WordIndex(
        shard["words"], shard.num_rows
    ).similarities():
        batch_positions, match_ids = np.nonzero(
            (similarities >= MIN_SIMILARITY) & (roots[row_ids, None] != roots)
        )
        roots = union_trees(roots, np.stack([row_ids[batch_positions], match_ids]))
    return [shard["scope"], shard["node"], shard["node"].take(roots)]


def _find_missing_edges(nodes: DataFrame, rows_per_part: int) -> DataFrame:
    """Find edges between components that should be merged.

    One edge is enough to merge two clusters, so a small sample of candidates is verified first for each pair.
    Only pairs that remain disconnected are searched exhaustively.
    """
    postings = rare_word_postings(nodes, rows_per_part)
    candidates = materialize(find_candidate_clusters(postings))
    non_singletons = candidates.filter(col("size") > 1)
    sample = top_per_group(
        non_singletons,
        ["component", "target"],
        ["node", "block"],
        _PROBES_PER_CLUSTER_PAIR,
    )
    sample_edges = materialize(
        _verify_candidate_edges(sample, postings, nodes, rows_per_part)
    )
    if not sample_edges.isEmpty():
        merged = connected_components(sample_edges)
        for endpoint in ("component", "target"):
            candidates = salted_join(
                candidates,
                merged.toDF(endpoint, f"merged_{endpoint}"),
                endpoint,
                spread_by="node",
                how="left",
            )
        candidates = candidates.filter(
            coalesce(col("merged_component") != col("merged_target"), lit(True))
        )
    return sample_edges.union(
        _verify_candidate_edges(candidates, postings, nodes, rows_per_part)
    )


def _verify_candidate_edges(
    candidates: DataFrame, postings: DataFrame, nodes: DataFrame, rows_per_part: int
) -> DataFrame:
    """Return component edges by comparing candidates with their target's members, first by sketch and then exactly."""
    members = postings.withColumns(
        {"target": col("component"), "parts": ceil(col("size") / rows_per_part)}
    )
    probes = candidates.withColumn("parts", ceil(col("target_size") / rows_per_part))
    pairs = materialize(
        probes.withColumn("part", _explode_salts())
        .alias("x")
        .join(
            members.withColumn("part", _hash_salt()).alias("y").hint("merge"),
            ["block", "target", "part"],
        )
        .filter(word_sets.similarity_bound("x", "y") >= MIN_SIMILARITY)
        .select(col("x.node").alias("a"), col("y.node").alias("b"))
        .distinct()
    )
    pairs_with_attrs = pairs
    for endpoint, other_endpoint in ("ab", "ba"):
        node_attrs = nodes.select(
            col("node").alias(endpoint),
            struct("scope", "component", "words").alias(f"of_{endpoint}"),
        )
        sizes = pairs.groupBy(endpoint).agg(count("*").alias("n"))
        pairs_with_attrs = salted_join(
            pairs_with_attrs,
            node_attrs,
            endpoint,
            sizes=sizes,
            spread_by=other_endpoint,
        )
    is_similar = (
        word_sets.similarity(col("of_a.words"), col("of_b.words")) >= MIN_SIMILARITY
    )
    matches = pairs_with_attrs.filter(
        (col("of_a.scope") == col("of_b.scope")) & is_similar
    )
    return (
        matches.select("of_a.scope", "of_a.component", "of_b.component")
        .toDF("scope", "a", "b")
        .distinct()
    )


def _hash_salt() -> Column:
    return pmod(xxhash64("node"), "parts")


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))

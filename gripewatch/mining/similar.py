"""Find the most similar past items for each new item, so that support agents can reuse existing knowledge."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from gripewatch.analytics.periods import Periods
from gripewatch.functions.text import distinct_words
from gripewatch.mining.shards import WordIndex, for_each_shard
from gripewatch.operators.joins import salted_join
from gripewatch.operators.ranking import top_per_group
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import DOUBLE, STRING, schema_of

ROWS_PER_SHARD = 50_000

_MATCH_SCHEMA = schema_of(review_id=STRING, similar_id=STRING, similarity=DOUBLE)
_MATCH_DTYPE = np.dtype(
    [("new", np.int64), ("past", np.int64), ("similarity", np.float64)]
)
_PAST_ROWS_PER_NEW_ROW = 4


def similar_past_tickets(
    enriched: DataFrame,
    periods: Periods,
    k: int = 3,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Match each recent high-urgency item to the `k` most similar same-product items from before the recent window.

    `similarity` is the Jaccard similarity of the word sets, and `place` is the rank, with ties broken by lowest id.
    The search is exact at any scale: a product's past items are hash partitioned into shards and its new items into
    blocks, and every block is queried against every shard's inverted index.
    """
    items = materialize(select_candidate_items(enriched, periods, k))
    is_new = col("is_new")
    count_exprs = [
        count("*").alias("n"),
        count_if(is_new).alias("n_new"),
        count_if(~is_new).alias("n_past"),
    ]
    sizes = materialize(
        items.groupBy("product")
        .agg(*count_exprs)
        .filter((col("n_new") > 0) & (col("n_past") > 0))
    )
    n_shards = ceil(col("n_past") / rows_per_shard)
    n_blocks = ceil(col("n_new") * _PAST_ROWS_PER_NEW_ROW / rows_per_shard)
    sharded = (
        salted_join(items, sizes, "product", sizes=sizes, spread_by="review_id")
        .withColumn("shard", _assign_or_replicate(n_shards, all_if=is_new))
        .withColumn("block", _assign_or_replicate(n_blocks, all_if=~is_new))
        .select(*items.columns, "shard", "block")
    )
    matches = for_each_shard(
        sharded,
        ["product", "shard", "block"],
        partial(_top_matches_in_shard, k),
        _MATCH_SCHEMA,
    )
    top_matches = top_per_group(
        matches, ["review_id"], [desc("similarity"), "similar_id"], k
    )
    return top_matches.select("review_id", "place", "similar_id", "similarity")


def select_candidate_items(enriched: DataFrame, periods: Periods, k: int) -> DataFrame:
    """Return the new high-urgency items and the past items that could be in their top `k`, each with its `words`.

    Products with no new high-urgency item are excluded, and only the `k` lowest past ids are kept per product and word
    set. `words` is sorted and space-delimited, because a string is much cheaper to shuffle and compare than an array.
    """
    item_cols = ("review_id", "product", "raw_text")
    new_items = materialize(
        periods.recent_window(enriched)
        .filter(col("urgency") == "high")
        .select(*item_cols)
    )
    products = materialize(new_items.select("product").distinct())
    past_items = (
        enriched.filter(~periods.is_recent())
        .select(*item_cols)
        .join(products, "product", "left_semi")
    )
    words = array_join(sort_array(distinct_words("raw_text")), " ").alias("words")
    new_items, past_items = (
        df.select("review_id", "product", words) for df in (new_items, past_items)
    )
    # Use a hash as the leading sort key because Spark sorts numbers much faster than strings.
    hashed = past_items.withColumn("hash", xxhash64("product", "words"))
    past_candidates = top_per_group(
        hashed, ["hash", "product", "words"], ["review_id"], k
    ).select(past_items.columns)
    return new_items.withColumn("is_new", lit(True)).union(
        past_candidates.withColumn("is_new", lit(False))
    )


def _assign_or_replicate(n_buckets: Column, all_if: Column) -> Column:
    hash_bucket = array(pmod(xxhash64("review_id"), n_buckets))
    return explode(when(all_if, sequence(lit(0), n_buckets - 1)).otherwise(hash_bucket))


def _top_matches_in_shard(k: int, shard: pa.Table) -> list:
    """Return each new item's top `k` matches among the shard's past items, breaking ties by lowest id."""
    shard = shard.filter(pc.not_equal(shard["words"], ""))
    shard = shard.sort_by([("is_new", "ascending"), ("review_id", "ascending")])
    n_past = shard["is_new"].combine_chunks().false_count
    if n_past in (0, shard.num_rows):
        return [[], [], []]
    matches = np.fromiter(
        WordIndex(pc.split_pattern(shard["words"], " "), n_past).best_matches(k),
        _MATCH_DTYPE,
    )
    return [
        shard["review_id"].take(matches["new"]),
        shard["review_id"].take(matches["past"]),
        matches["similarity"],
    ]

"""Repetition metrics for feedback: distinct text counts and frequent phrases."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    octet_length,
    stack,
    xxhash64,
)

from gripewatch.functions.text import phrases, words
from gripewatch.functions.times import day_of, truncate_to_week
from gripewatch.operators.small_tables import (
    broadcast_if_small_bytes,
    broadcast_if_small,
)
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package
from gripewatch.taxonomy import Taxonomy
from gripewatch.warehouse.enriched import join_tags

# Log2 of the HyperLogLog bucket count; gives a standard error of about 0.6%.
SKETCH_BITS = 15

# Added to every complaint so that counting phrases also counts complaints. Never occurs as a real phrase.
_TOTAL_SENTINEL = ""


def approx_distinct_texts(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the item count and approximate distinct text count per root cause, at daily and weekly grain.

    Texts are hashed before the join, and weekly estimates are merged from the daily sketches.
    """
    hashed = feedback.select(
        "review_id", day_of().alias("day"), xxhash64("raw_text").alias("text")
    )
    sketch = hll_sketch_agg("text", SKETCH_BITS)
    daily = (
        join_tags(hashed, tags)
        .groupBy("day", "root_cause")
        .agg(count("*").alias("n"), sketch.alias("texts"))
    )
    grains = stack(
        lit(2), lit("day"), "day", lit("week"), truncate_to_week(col("day"))
    ).alias("grain", "period_start")
    estimate = hll_sketch_estimate(hll_union_agg("texts"))
    return (
        daily.select(grains, "*")
        .groupBy("grain", "period_start", "root_cause")
        .agg(F.sum("n").alias("n"), least(estimate, F.sum("n")).alias("distinct_texts"))
    )


def frequent_phrases(
    enriched: DataFrame, taxonomy: Taxonomy, length: int = 3, min_share: float = 0.015
) -> DataFrame:
    """Return the phrases of `length` words that occur in at least `min_share` of a known cause's negative items.

    The results and counts are exact, but the long tail of rare phrases is never shuffled. The first pass emits a
    partial count only for batches where a phrase reaches `min_share / 2`. The omitted counts total less than that
    share of the cause's items, so a frequent phrase's partial counts must reach it. The second pass counts only
    those candidates.
    """
    is_complaint = (col("sentiment") == "negative") & taxonomy.allows("root_cause")
    complaints = materialize(
        enriched.filter(is_complaint).select(
            "root_cause", words("raw_text").alias("words")
        )
    )
    phrase_array = array_union(
        phrases(col("words"), length), array(lit(_TOTAL_SENTINEL))
    )
    item_phrases = complaints.sortWithinPartitions("root_cause").select(
        "root_cause", phrase_array.alias("phrases")
    )
    ship_package(enriched.sparkSession)
    batch_counts = item_phrases.mapInArrow(
        partial(_find_candidate_phrases, min_share / 2),
        "root_cause string, phrase string, n long",
    )
    partial_counts = materialize(
        batch_counts.groupBy("root_cause", "phrase").agg(F.sum("n").alias("n"))
    )

    is_total = col("phrase") == _TOTAL_SENTINEL
    cause_totals = partial_counts.filter(is_total).select(
        "root_cause", col("n").alias("n_cause")
    )
    with_totals = partial_counts.filter(~is_total).join(
        broadcast_if_small(cause_totals, len(taxonomy.root_cause)), "root_cause"
    )
    candidates = with_totals.filter(col("n") >= min_share / 2 * col("n_cause")).drop(
        "n"
    )
    n_bytes = (
        candidates.agg(
            F.sum(octet_length("root_cause") + octet_length("phrase"))
        ).first()[0]
        or 0
    )
    return (
        complaints.select("root_cause", explode(phrase_array).alias("phrase"))
        .join(broadcast_if_small_bytes(candidates, n_bytes), ["root_cause", "phrase"])
        .groupBy("root_cause", "phrase")
        .agg(count("*").alias("n_estimate"), F.max("n_cause").alias("n_cause"))
        .filter(col("n_estimate") >= min_share * col("n_cause"))
    )


def _find_candidate_phrases(
    min_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the phrases that occur in at least `min_share` of a cause's items in that batch."""
    for batch in batches:
        encoded_causes = batch["root_cause"].dictionary_encode()
        encoded_phrases = batch["phrases"].flatten().dictionary_encode()
        item_cause_ids = encoded_causes.indices.to_numpy().astype(np.int64)
        phrase_cause_ids = np.repeat(
            item_cause_ids, batch["phrases"].value_lengths().to_numpy()
        )
        packed_keys, counts = np.unique(
            phrase_cause_ids << 32 | encoded_phrases.indices.to_numpy(),
            return_counts=True,
        )
        is_frequent = (
            counts >= min_share * np.bincount(item_cause_ids)[packed_keys >> 32]
        )
        cause_ids, phrase_ids = np.divmod(packed_keys[is_frequent], 1 << 32)
        columns = [
            encoded_causes.dictionary.take(cause_ids),
            encoded_phrases.dictionary.take(phrase_ids),
            counts[is_frequent],
        ]
        yield pa.record_batch(columns, ["root_cause", "phrase", "n"])

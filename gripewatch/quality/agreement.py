"""Inter-model agreement and consensus labeling, neither of which requires ground-truth labels.

Both jobs collect the models' votes for each item and count the items that share each vote pattern. The cost of
later steps depends on the number of models and labels, not on the number of items.
"""

from decimal import Context, Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_element_at,
    when,
)

from gripewatch.functions.stats import exact, ratio, sum_where
from gripewatch.operators.columns import compute_once
from gripewatch.operators.small_tables import collect_small, small_table
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import DOUBLE, LABEL_COLUMNS, STRING, schema_of
from gripewatch.tagging.replies import get_latest_usable_tags
from gripewatch.taxonomy import Taxonomy

MAX_PASSES = 20

# Weights are summed as decimals with a scale of 32. Sums that differ only by rounding error are treated as ties.
_WEIGHT_TYPE = "decimal(37,32)"
_TIE_MARGIN = Decimal("1e-28")


class Consensus(NamedTuple):
    """The consensus root cause of each item and the final weight of each model."""

    labels: DataFrame
    weights: DataFrame


def model_agreement(calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute agreement and Cohen's kappa per model pair and tag field, over the items both models tagged."""
    vote_patterns = (
        _collect_votes(calls, taxonomy, *LABEL_COLUMNS).groupBy("votes").count()
    )
    group_keys = ["model_a", "model_b", "tag_field"]
    stack_args = (
        arg
        for label in LABEL_COLUMNS
        for arg in (lit(label), f"a.{label}", f"b.{label}")
    )
    label_pairs = (
        vote_patterns.select("*", posexplode("votes").alias("index", "a"))
        .withColumn("b", explode(F.slice("votes", col("index") + 2, size("votes"))))
        .select(
            "count",
            col("a.model_name").alias("model_a"),
            col("b.model_name").alias("model_b"),
            stack(lit(len(LABEL_COLUMNS)), *stack_args).alias(
                "tag_field", "label_a", "label_b"
            ),
        )
    )
    label_counts = (
        label_pairs.withColumn(
            "label", explode(array_distinct(array("label_a", "label_b")))
        )
        .groupBy(*group_keys, "label")
        .agg(
            sum_where(col("label_a") == col("label"), col("count")).alias("by_a"),
            sum_where(col("label_b") == col("label"), col("count")).alias("by_b"),
            sum_where(col("label_a") == col("label_b"), col("count")).alias("by_both"),
        )
    )
    n = F.sum("by_a")
    n_agreed = F.sum("by_both")
    chance_matches = F.sum(exact(col("by_a")) * col("by_b"))
    return label_counts.groupBy(*group_keys).agg(
        n.alias("n"),
        ratio(n_agreed, n).alias("agreement"),
        ratio(
            exact(n_agreed) * n - chance_matches, exact(n) * n - chance_matches
        ).alias("kappa"),
    )


def consensus_labels(
    calls: DataFrame, taxonomy: Taxonomy, max_passes: int = MAX_PASSES
) -> Consensus:
    """Assign each item's root cause by weighted vote while iteratively estimating each model's reliability.

    All models start with equal weight. Each pass picks a winning cause per item, then sets each model's weight to
    its smoothed win rate on items with multiple votes. `support` is the winner's share of an item's vote weight.
    """
    item_votes = materialize(_collect_votes(calls, taxonomy, "root_cause"))
    vote_patterns = materialize(item_votes.groupBy("votes").count())
    previous_weights: dict[str, Fraction] = {}
    weights = previous_weights
    for _ in range(max_passes):
        previous_weights, weights = weights, _update_weights(vote_patterns, weights)
        if weights == previous_weights:
            break

    labels = compute_once(
        item_votes, "root_cause", _winning_cause(previous_weights)
    ).select(
        "review_id",
        "root_cause",
        size("votes").alias("n_votes"),
        ratio(
            _cause_weight(col("root_cause"), weights),
            _total_weight(col("votes"), weights),
        ).alias("support"),
    )
    rows = [
        {"model_name": model, "weight": float(weight)}
        for model, weight in weights.items()
    ]
    return Consensus(
        labels,
        small_table(
            calls.sparkSession, rows, schema_of(model_name=STRING, weight=DOUBLE)
        ),
    )


def _collect_votes(
    calls: DataFrame, taxonomy: Taxonomy, *label_columns: str
) -> DataFrame:
    votes = sort_array(collect_list(struct("model_name", *label_columns)))
    return (
        get_latest_usable_tags(calls, taxonomy, "model_name")
        .groupBy("review_id")
        .agg(votes.alias("votes"))
    )


def _update_weights(
    vote_patterns: DataFrame, weights: dict[str, Fraction]
) -> dict[str, Fraction]:
    has_multiple_votes = size("votes") > 1
    counts = (
        compute_once(vote_patterns, "winner", _winning_cause(weights))
        .select("*", inline("votes"))
        .groupBy("model_name")
        .agg(
            sum_where(
                has_multiple_votes & (col("root_cause") == col("winner")), col("count")
            ),
            sum_where(has_multiple_votes, col("count")),
        )
    )
    return {
        model: Fraction(wins + 1, total + 2)
        for model, wins, total in collect_small(counts, "model weights")
    }


def _winning_cause(weights: dict[str, Fraction]) -> Column:
    """Return the cause with the highest total weight, breaking ties in ascending lexicographic order."""
    causes = array_distinct("votes.root_cause")
    max_weight = array_max(transform(causes, lambda c: _cause_weight(c, weights)))
    winner = array_min(
        F.filter(
            causes, lambda c: max_weight - _cause_weight(c, weights) < lit(_TIE_MARGIN)
        )
    )
    return when(size(causes) == 1, causes[0]).otherwise(winner)


def _cause_weight(cause: Column, weights: dict[str, Fraction]) -> Column:
    return _total_weight(
        F.filter("votes", lambda vote: vote["root_cause"] == cause), weights
    )


def _total_weight(votes: Column, weights: dict[str, Fraction]) -> Column:
    """Sum the model weights of `votes`, defaulting to 1 for a model that has no weight yet."""
    decimals = [
        str(Context(prec=34).divide(*weight.as_integer_ratio()))
        for weight in weights.values()
    ]
    weight_map = map_from_arrays(lit(list(weights)), lit(decimals)).cast(
        f"map<string,{_WEIGHT_TYPE}>"
    )

    def add_weight(total: Column, vote: Column) -> Column:
        weight = coalesce(
            try_element_at(weight_map, vote["model_name"]), lit(1).cast(_WEIGHT_TYPE)
        )
        return (total + weight).cast(_WEIGHT_TYPE)

    return aggregate(votes, lit(0).cast(_WEIGHT_TYPE), add_weight)

"""Token usage and reliability metrics for the model service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from gripewatch.functions import strict_json
from gripewatch.functions.stats import percent
from gripewatch.functions.times import day_of
from gripewatch.operators.columns import compute_once
from gripewatch.sources.feed import latest_versions
from gripewatch.tagging.replies import align_tags
from gripewatch.taxonomy import Taxonomy

UNKNOWN_PRODUCT = "(unknown)"
_TOKEN_COUNTS = ("input_tokens", "output_tokens")


def reply_health_daily(calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Report call failures, parse errors, count mismatches and the item fallback rate per day and model."""
    # Count each call once by using only its first item.
    is_first_item = col("pos") == 0
    status = col("tag_status")
    return (
        align_tags(calls, taxonomy)
        .groupBy(day_of("called_at").alias("day"), "model_name")
        .agg(
            count_if(is_first_item).alias("n_calls"),
            count_if(is_first_item & (status == "error")).alias("n_failed"),
            count_if(is_first_item & (status == "unparsed")).alias("n_unparsed"),
            count_if(is_first_item & col("count_mismatch")).alias("n_mismatched"),
            count("*").alias("n_items"),
            percent(count_if(status != "ok"), count("*")).alias("pct_defaulted"),
            avg(when(is_first_item, col("latency_ms"))).alias("mean_latency_ms"),
        )
    )


def token_usage_by_product(calls: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate token usage by model and product, allocating each call's tokens evenly across its items."""
    body = strict_json.parse(col("response_body"))
    usage = strict_json.members(
        strict_json.members(body, "usage")["usage"], *_TOKEN_COUNTS
    )
    tokens_per_item = {
        name: coalesce(
            strict_json.as_integer(col("usage")[name]).cast("double"), lit(0.0)
        )
        / size("review_ids")
        for name in _TOKEN_COUNTS
    }
    token_totals = [F.sum(name).alias(name) for name in _TOKEN_COUNTS]
    usage_by_review = (
        compute_once(calls.filter(size("review_ids") > 0), "usage", usage)
        .withColumns(tokens_per_item)
        .withColumn("review_id", explode("review_ids"))
        .groupBy("model_name", "review_id")
        .agg(count("*").alias("n_sent"), *token_totals)
    )
    return (
        usage_by_review.join(latest_versions(feed, "product"), "review_id", "left")
        .groupBy(
            "model_name", coalesce("product", lit(UNKNOWN_PRODUCT)).alias("product")
        )
        .agg(F.sum("n_sent").alias("n_sent"), *token_totals)
    )

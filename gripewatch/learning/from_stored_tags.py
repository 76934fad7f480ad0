"""Root cause classifiers that reuse stored tags as training data, to fill in missing tags and detect label errors."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, asc, col, desc, exp, get, when

from gripewatch.learning.classifier import TextClassifier
from gripewatch.operators.numbering import number_rows
from gripewatch.runtime.scratch import materialize
from gripewatch.taxonomy import Taxonomy, is_fallback
from gripewatch.warehouse.enriched import join_tags


def distill_stored_tags(
    feedback: DataFrame, tags: DataFrame, taxonomy: Taxonomy, model_path: str
) -> DataFrame:
    """Predict root causes for `untagged` items and for a `holdout` set used for evaluation.

    The holdout set contains items with a valid, non-fallback tag and an ID ending in 0. The classifier is saved
    under `model_path`.
    """
    role = (
        when(col("teaches").isNull(), "untagged")
        .when(col("teaches") & col("review_id").endswith("0"), "holdout")
        .when(col("teaches"), "example")
    )
    joined = join_tags(
        feedback, tags.withColumn("teaches", _is_training_example(taxonomy)), "left"
    )
    items = materialize(
        joined.select("review_id", "raw_text", "root_cause", role.alias("role"))
    )
    is_training = col("role") == "example"
    classifier = TextClassifier.train(
        items.filter(is_training), "root_cause", taxonomy.values("root_cause")
    )
    predictions = classifier.save(model_path).predict(items.filter(~is_training))
    return predictions.select(
        "review_id", "role", col("prediction").alias("root_cause"), "confidence"
    )


def suspect_tags(
    enriched: DataFrame, taxonomy: Taxonomy, fraction: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return the `fraction` of valid, non-fallback tags most likely to be wrong, each with a suggested root cause.

    `suspicion` is the probability of the suggested cause, normalized over only the suggested and stored causes.
    """
    candidates = materialize(
        enriched.filter(_is_training_example(taxonomy)).select(
            "review_id", "raw_text", "root_cause"
        )
    )
    classifier = TextClassifier.train(
        candidates, "root_cause", taxonomy.values("root_cause")
    )
    stored_index = array_position("ranking.label", col("root_cause")) - 1
    stored = col("ranking")[stored_index]
    suggested = get("ranking", when(stored_index == 0, 1).otherwise(0))
    scored = classifier.predict(candidates).select(
        "review_id",
        col("root_cause").alias("stored_cause"),
        suggested["label"].alias("suggested_cause"),
        (1 / (1 + exp(stored["log_odds"] - suggested["log_odds"]))).alias("suspicion"),
    )
    ranked, total = number_rows(
        materialize(scored), [desc("suspicion"), asc("review_id")]
    )
    return ranked.filter(col("row_no") < int(total * fraction)).drop("row_no")


def _is_training_example(taxonomy: Taxonomy) -> Column:
    return taxonomy.allows("root_cause") & ~is_fallback()

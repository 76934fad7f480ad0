"""Local taggers trained on the feed's hand labels. IDs ending in 0 or 5 are held out from training."""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from gripewatch.learning.classifier import TextClassifier
from gripewatch.operators.numbering import number_rows
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import run_together
from gripewatch.schemas import HAND_LABEL_COLUMNS, LABEL_COLUMNS
from gripewatch.sources.feed import latest_versions
from gripewatch.taxonomy import Taxonomy


class LocalTagging(NamedTuple):
    """Holdout predictions, and the accuracy per `tag_field` on the `n` holdout items that have hand labels."""

    predictions: DataFrame
    accuracy: DataFrame


class Routing(NamedTuple):
    """The route for each holdout item, and the IDs and texts queued for the hosted model."""

    routes: DataFrame
    queue: DataFrame


def train_local_tagger(
    feed: DataFrame, taxonomy: Taxonomy, model_path: str
) -> LocalTagging:
    """Train and save one classifier per label under `model_path`, then tag the holdout set with the reloaded models."""
    items = _get_latest_items(feed)
    is_fully_labelled = taxonomy.allows_all(HAND_LABEL_COLUMNS)
    train_df = items.filter(~_is_held_out() & is_fully_labelled)

    def train(label: str) -> TextClassifier:
        model = TextClassifier.train(
            train_df, HAND_LABEL_COLUMNS[label], taxonomy.values(label)
        )
        return model.save(f"{model_path}/{label}")

    classifiers = run_together(
        feed.sparkSession, {label: partial(train, label) for label in LABEL_COLUMNS}
    )
    tagged = items.filter(_is_held_out())
    for label, classifier in classifiers.items():
        tagged = classifier.predict(tagged).select(
            *tagged.columns, col("prediction").alias(label)
        )
    tagged = materialize(tagged.drop("raw_text"))

    is_correct = {
        label: (col(label) == col(target)).cast("int")
        for label, target in HAND_LABEL_COLUMNS.items()
    }
    eval_df = (
        tagged.filter(is_fully_labelled)
        .withColumns(is_correct)
        .unpivot([], LABEL_COLUMNS, "tag_field", "right")
    )
    accuracy = eval_df.groupBy("tag_field").agg(
        count("*").alias("n"), avg("right").alias("accuracy")
    )
    return LocalTagging(tagged.select("review_id", *LABEL_COLUMNS), accuracy)


def route_by_confidence(
    feed: DataFrame, taxonomy: Taxonomy, hosted_fraction: Fraction = Fraction(3, 10)
) -> Routing:
    """Route the least confident `hosted_fraction` of root cause predictions to `model` and the rest to `local`."""
    items = _get_latest_items(feed)
    holdout = items.filter(_is_held_out()).select("review_id", "raw_text")
    classifier = TextClassifier.train(
        items.filter(~_is_held_out()), "true_root_cause", taxonomy.values("root_cause")
    )
    predictions = classifier.predict(holdout).select(
        "review_id", col("prediction").alias("root_cause"), "confidence"
    )
    ranked, total = number_rows(materialize(predictions), ["confidence", "review_id"])
    route = when(col("row_no") < int(total * hosted_fraction), "model").otherwise(
        "local"
    )
    routes = ranked.withColumn("route", route).drop("row_no")
    return Routing(
        routes,
        holdout.join(routes.filter(col("route") == "model"), "review_id", "left_semi"),
    )


def _get_latest_items(feed: DataFrame) -> DataFrame:
    return materialize(latest_versions(feed, "raw_text", *HAND_LABEL_COLUMNS.values()))


def _is_held_out() -> Column:
    return col("review_id").endswith("0") | col("review_id").endswith("5")

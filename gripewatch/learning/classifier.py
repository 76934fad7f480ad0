"""A local naive Bayes text classifier over hashed word features. Training takes a single pass over the data."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    exp,
    lit,
    size,
    sort_array,
    sqrt,
)

from gripewatch.functions.text import distinct_words
from gripewatch.operators.columns import compute_once
from gripewatch.operators.small_tables import small_table

N_FEATURES = 1 << 15
SMOOTHING = 0.1


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one label from `raw_text` alone, so identical texts always get the same prediction."""

    model: PipelineModel

    @classmethod
    def train(
        cls, df: DataFrame, label_column: str, labels: list[str]
    ) -> "TextClassifier":
        """Train on the rows whose `label_column` is one of `labels`."""
        labelled = df.select(
            distinct_words("raw_text").alias("_words"), col(label_column).alias("name")
        )
        # Add one empty text per label so that labels without examples stay in the model, with the lowest prior.
        placeholders = small_table(
            df.sparkSession,
            [{"_words": [], "name": label} for label in labels],
            labelled.schema,
        )
        label_index = array_position(lit(labels), col("name")) - 1
        train_df = (
            labelled.union(placeholders)
            .withColumn("_label", label_index)
            .filter(col("_label") >= 0)
        )
        stages = [
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=N_FEATURES),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_index",
                rawPredictionCol="_scores",
                probabilityCol="",
                smoothing=SMOOTHING,
            ),
            IndexToString(inputCol="_index", outputCol="prediction", labels=labels),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> "TextClassifier":
        """Save the classifier to `path`, which must not exist, and return the reloaded copy."""
        self.model.save(path)
        return self.load(path)

    @property
    def labels(self) -> list[str]:
        """The labels that can be predicted."""
        return self.model.stages[-1].getLabels()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, `confidence` and a `ranking` of every `label` by descending `log_odds`.

        Naive Bayes assumes that words are conditionally independent, which makes it overconfident on long texts.
        To compensate, scores are divided by the square root of the word count.
        """
        scored = self.model.transform(
            df.withColumn("_words", distinct_words("raw_text"))
        )
        scored = compute_once(scored, "_scores", vector_to_array(col("_scores")))
        scaling_columns = {
            "_best": array_max("_scores"),
            "_damping": sqrt(size("_words") + 1),
        }
        log_odds = [
            (col("_scores")[i] - col("_best")) / col("_damping")
            for i in range(len(self.labels))
        ]
        label_scores = arrays_zip(
            array(*log_odds).alias("log_odds"), lit(self.labels).alias("label")
        )
        return scored.withColumns(scaling_columns).select(
            *df.columns,
            "prediction",
            (1 / sum(map(exp, log_odds))).alias("confidence"),
            sort_array(label_scores, asc=False).alias("ranking"),
        )

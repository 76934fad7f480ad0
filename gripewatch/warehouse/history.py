"""Build each item's label history (SCD Type 2), which upserts do not preserve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from gripewatch.operators.runs import number_runs
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import LABEL_COLUMNS


def tag_history(tagged: DataFrame) -> DataFrame:
    """Return one row per version of an id's labels, valid from its first delivery until the next version starts.

    A version is a run of consecutive deliveries, in `load_seq` order, with the same labels. Duplicates count once.
    """
    labelled = tagged.dropna(subset=["review_id", *LABEL_COLUMNS])
    deliveries = labelled.select(
        "review_id", "load_seq", "delivered_at", struct(*LABEL_COLUMNS).alias("labels")
    )
    versions = materialize(
        number_runs(deliveries.distinct(), "review_id", "load_seq", "labels")
        .groupBy("review_id", col("run_no").cast("int").alias("version_no"), "labels")
        .agg(
            min_by("delivered_at", "load_seq").alias("valid_from"),
            count("*").alias("n_rows"),
        )
    )
    # Use a self-join to find the next version, since a window would put all versions of a hot key in one task.
    previous_version_no = (col("version_no") - 1).alias("version_no")
    end_times = versions.select(
        "review_id", previous_version_no, col("valid_from").alias("valid_to")
    )
    return versions.join(end_times, ["review_id", "version_no"], "left").select(
        "review_id", "version_no", "labels.*", "valid_from", "valid_to", "n_rows"
    )

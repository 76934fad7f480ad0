"""Synthetic feedback for detector and load tests. Sampling hashes the seed and row ID, so runs are deterministic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    length,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    repeat,
    replace,
    xxhash64,
)

from gripewatch.functions.times import timestamp_literal
from gripewatch.operators.numbering import number_rows
from gripewatch.operators.small_tables import SMALL_TABLE_ROWS, broadcast_if_small
from gripewatch.runtime.session import run_together
from gripewatch.schemas import FEEDBACK_COLUMNS, HAND_LABEL_COLUMNS, LABEL_COLUMNS
from gripewatch.taxonomy import FOCUS_CAUSE

# IDs are ID_PREFIX plus a number zero-padded to at least ID_DIGITS digits. Templates may use the product placeholder.
ID_PREFIX = "FB-"
ID_DIGITS = 5
PRODUCT_PLACEHOLDER = "{product}"

SEED = 42


def synth_feedback(
    templates: DataFrame,
    n: int,
    as_of: datetime,
    product: str,
    *,
    days: int = 45,
    first_id: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Generate `n` labelled items for `product` with consecutive IDs.

    Each item samples a row of `templates` (`template_no`, `template_text`, the three labels and `source`) and a
    timestamp at one-second granularity from the `days` days ending at `as_of`, inclusive of both bounds.
    """
    numbered, n_templates = number_rows(templates, ["template_no"])
    if n > 0 and n_templates == 0:
        raise ValueError("There are no templates to draw from.")

    def sample_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{salt} {seed} {first_id}"), "id"), lit(upper_bound))

    id_suffix = (lit(Decimal(first_id)) + col("id")).cast("string")
    samples = templates.sparkSession.range(n).select(
        concat(
            lit(ID_PREFIX), repeat(lit("0"), ID_DIGITS - length(id_suffix)), id_suffix
        ).alias("review_id"),
        (
            timestamp_literal(as_of)
            - make_dt_interval(secs=sample_int("time", days * 24 * 3600 + 1))
        ).alias("created_at"),
        sample_int("template", max(n_templates, 1)).alias("row_no"),
        lit(product).cast("string").alias("product"),
    )
    text = replace("template_text", lit(PRODUCT_PLACEHOLDER), "product")
    joined = samples.join(
        broadcast_if_small(numbered, n_templates, SMALL_TABLE_ROWS), "row_no"
    )
    return joined.withColumn("raw_text", text).select(*FEEDBACK_COLUMNS, *LABEL_COLUMNS)


def templates_from_feed(feed: DataFrame) -> DataFrame:
    """Build templates from a feed's complete, hand-labelled rows, giving synthetic data a realistic distribution."""
    labels = (
        col(hand_label).alias(label) for label, hand_label in HAND_LABEL_COLUMNS.items()
    )
    template_columns = (
        col("feed_seq").alias("template_no"),
        col("raw_text").alias("template_text"),
    )
    return feed.select(*template_columns, *labels, "source").dropna()


def synth_feed(
    templates: DataFrame,
    as_of: datetime,
    product: str,
    n_background: int,
    n_burst: int,
    *,
    cause: str = FOCUS_CAUSE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a hand-labelled feed with steady background volume that ends in a three-day burst of `cause`."""
    background = synth_feedback(templates, n_background, as_of, product, seed=seed)
    burst = _generate_burst(
        templates, cause, n_burst, as_of, product, n_background, seed
    )
    return background.unionByName(burst).withColumnsRenamed(HAND_LABEL_COLUMNS)


def inject_spike(
    feedback: DataFrame,
    enriched: DataFrame,
    templates: DataFrame,
    as_of: datetime,
    *,
    cause: str = FOCUS_CAUSE,
    one_per: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Append a three-day burst of `cause`, flagged `injected`, to the enriched rows to verify that the detector fires.

    The burst has one item for every `one_per` real items. It uses the most frequent product in `feedback` and
    continues that table's ID sequence.
    """
    real_rows = enriched.select(*FEEDBACK_COLUMNS, *LABEL_COLUMNS)
    id_number = regexp_extract(
        "review_id", rf"\A{ID_PREFIX}(\d{{{ID_DIGITS},}})\z", 1
    ).try_cast("decimal(38,0)")
    stats = run_together(
        feedback.sparkSession,
        {
            "rows": real_rows.count,
            "ids": feedback.agg(
                coalesce(F.max(id_number), lit(-1)).alias("largest")
            ).first,
            "commonest": feedback.groupBy("product")
            .count()
            .orderBy(desc("count"), "product")
            .first,
        },
    )
    product = stats["commonest"].product if stats["commonest"] else ""
    burst = _generate_burst(
        templates,
        cause,
        stats["rows"] // one_per,
        as_of,
        product,
        int(stats["ids"].largest) + 1,
        seed,
    )
    return real_rows.withColumn("injected", lit(False)).unionByName(
        burst.withColumn("injected", lit(True))
    )


def _generate_burst(
    templates: DataFrame,
    cause: str,
    n: int,
    as_of: datetime,
    product: str,
    first_id: int,
    seed: int,
) -> DataFrame:
    cause_templates = templates.filter(col("root_cause") == cause)
    return synth_feedback(
        cause_templates, n, as_of, product, days=3, first_id=first_id, seed=seed
    )

"""Tag rows with a model: batch the rows, send the requests, then log, parse and validate the responses."""

import hashlib
import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, get, lit, struct, when

from gripewatch.functions.text import fingerprint, null_to_empty
from gripewatch.operators.ranking import latest_per_key
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import TAG_COLUMNS
from gripewatch.tagging import prompts
from gripewatch.tagging.batching import (
    BATCH_SIZE,
    assign_batches,
    assign_unordered_batches,
)
from gripewatch.tagging.calls import OK_STATUS, CallLog, CallPolicy
from gripewatch.tagging.clients import ClientFactory
from gripewatch.tagging.replies import align_tags, is_usable
from gripewatch.taxonomy import STANDARD_TAXONOMY, Taxonomy

_ITEM_COLUMNS = ("item_key", "review_id", "raw_text")
_RESULT_COLUMNS = (*TAG_COLUMNS, "tag_status", "count_mismatch")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tagger:
    """Tags rows by calling a model, using the call log as a response cache.

    Responses are cached per item, not per batch. A later run with the same log sends only the items with no logged
    response, even if the input has grown or the batch size has changed. Changing the model or taxonomy invalidates
    the cache. With `resend_unusable`, items whose logged answers are unusable are also resent.
    `batches` counts the `answered` and `unanswered` batches that this tagger has sent.
    """

    client_factory: ClientFactory
    log: CallLog
    taxonomy: Taxonomy = STANDARD_TAXONOMY
    batch_size: int = BATCH_SIZE
    policy: CallPolicy = CallPolicy()
    model: str = prompts.MODEL
    resend_unusable: bool = False
    batches: Counter[str] = field(default_factory=Counter, compare=False)

    def tag(self, df: DataFrame, identity: Sequence[Column | str]) -> DataFrame:
        """Add a validated tag, `tag_status` and `count_mismatch` to a DataFrame with `review_id` and `raw_text`.

        The `identity` columns and the text together must uniquely identify each row. Model calls run eagerly, and
        the result reads from the log. Every row is kept; rows without a valid answer get the fallback tag.
        """
        keyed = materialize(
            df.drop(*_RESULT_COLUMNS).withColumn("item_key", self._item_key(identity))
        )
        # If the log has calls from previous runs, filter it to these items before parsing any responses.
        item_keys = keyed.select("item_key") if self.log.exists() else None
        pending = keyed.join(self._settled_items(item_keys), "item_key", "left_anti")
        n_pending = pending.count()
        batched = assign_unordered_batches(
            pending.select(*_ITEM_COLUMNS), "item_key", n_pending, self.batch_size
        )
        batches = prompts.collect_batch_items(
            batched, ["slice_no", "batch_no"], carry=["item_key"]
        )
        self._send(batches, math.ceil(n_pending / self.batch_size))

        # Items are rarely logged twice, so deduplicating before the shuffle would only add a sort.
        answers = self._answers(item_keys).repartition("item_key")
        best = latest_per_key(
            answers,
            ["item_key"],
            struct(is_usable(), col("tag_status") == "ok", "call_id"),
        )
        return keyed.join(best.drop("call_id"), "item_key", "left").drop("item_key")

    def classify_batches(self, feed: DataFrame) -> DataFrame:
        """Send the feed in consecutive batches and return each batch's attempt count, outcome and raw response."""
        batched = assign_batches(
            feed.select("feed_seq", "review_id", "raw_text"), self.batch_size
        )
        keyed = batched.withColumn(
            "item_key", self._item_key(["feed_seq", "review_id"])
        )
        batches = prompts.collect_batch_items(keyed, carry=["item_key"])
        requests = materialize(batches.withColumn("item_keys", col("items.item_key")))
        join_keys = ["batch_no", "item_keys"]
        pending = requests.join(self.log.read(), join_keys, "left_anti")
        self._send(pending, pending.count())

        attempts = requests.select(*join_keys, "n_items").join(
            self.log.read(), join_keys
        )
        return attempts.groupBy("batch_no", "n_items").agg(
            F.max("attempt").alias("attempts"),
            when(bool_or(col("http_status") == OK_STATUS), "ok")
            .otherwise("error")
            .alias("outcome"),
            F.max("response_body").alias("response"),
        )

    def _item_key(self, identity: Sequence[Column | str]) -> Column:
        config_hash = hashlib.sha256(
            f"{self.model}\n{prompts.build_system_prompt(self.taxonomy)}".encode()
        ).hexdigest()
        return fingerprint(lit(config_hash), *identity, null_to_empty("raw_text"))

    def _send(self, batches: DataFrame, n_batches: int) -> None:
        """Send the batches to the model. Requests are built after the shuffle so each text is shuffled only once."""
        if n_batches:
            with_prompts = prompts.with_prompt(self.policy.deal(batches, n_batches))
            requests = prompts.build_requests(with_prompts, self.taxonomy, self.model)
            with_model_name = requests.withColumn("model_name", lit(self.model))
            self.batches.update(
                self.log.send(with_model_name, self.client_factory, self.policy)
            )

    def _answers(self, item_keys: DataFrame | None) -> DataFrame:
        aligned = align_tags(self.log.read(about=item_keys), self.taxonomy)
        return aligned.select(
            get("item_keys", "pos").alias("item_key"), "call_id", *_RESULT_COLUMNS
        )

    def _settled_items(self, item_keys: DataFrame | None) -> DataFrame:
        if self.resend_unusable:
            return self._answers(item_keys).filter(is_usable()).select("item_key")
        responses = self.log.read().filter(col("http_status") == OK_STATUS)
        return responses.select(explode("item_keys").alias("item_key"))


def report_statuses(tagged: DataFrame) -> dict[str, int]:
    """Log and return the row count per `tag_status`. Any status other than `ok` means the fallback tag was applied."""
    counts = dict(sorted(tagged.groupBy("tag_status").count().collect()))
    logger.log(
        logging.WARNING if "error" in counts else logging.INFO,
        "Rows by tag status: %s",
        counts,
    )
    return counts

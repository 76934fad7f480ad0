"""Parse logged model responses into tags. Response content can never fail the job or modify an input column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from gripewatch.functions import strict_json
from gripewatch.functions.text import strip
from gripewatch.operators.columns import compute_once
from gripewatch.operators.ranking import latest_per_key
from gripewatch.schemas import TAG_COLUMNS
from gripewatch.tagging.calls import OK_STATUS
from gripewatch.tagging.validation import apply_fallback_tag
from gripewatch.taxonomy import Taxonomy

# Models may wrap a reply in Markdown code fences even when instructed not to.
_CODE_FENCE_PATTERN = r"\A```json(?:```)?|\A```|```\z"


def extract_reply(calls: DataFrame) -> DataFrame:
    """Add `reply`: the concatenated text blocks with code fences stripped. Null for failed or malformed responses."""
    body = strict_json.parse(
        when(col("http_status") == OK_STATUS, col("response_body"))
    )
    content = strict_json.elements(strict_json.members(body, "content")["content"])
    blocks = transform(
        content, lambda block: strict_json.members(block, "type", "text")
    )
    text_blocks = F.filter(
        blocks, lambda block: strict_json.as_string(block["type"]) == "text"
    )
    texts = transform(text_blocks, lambda block: strict_json.as_string(block["text"]))
    return compute_once(
        calls,
        "reply",
        strip(regexp_replace(strip(array_join(texts, "")), _CODE_FENCE_PATTERN, "")),
    )


def parse_tags(calls: DataFrame) -> DataFrame:
    """Explode each reply that is exactly one JSON array into one row per element, without validating the tags."""
    answers = extract_reply(calls).select(
        "call_id", posexplode(_answers()).alias("pos", "answer")
    )
    return answers.select("call_id", "pos", "answer.*")


def align_tags(calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one row per item sent, with the call's columns, the item's `pos` and `review_id`, and its validated tag.

    Answers are matched to items by position. `tag_status` is `ok` or the reason the fallback tag was applied:
    `error` (no reply), `unparsed` (no JSON array), `missing` (array too short) or `invalid` (invalid label).
    `count_mismatch` flags every item of a reply with the wrong number of answers, since they may be misaligned.
    """
    parsed = compute_once(extract_reply(calls), "answers", _answers())
    items = parsed.select("*", posexplode("review_ids").alias("pos", "review_id"))
    aligned = items.withColumns(
        {field: get("answers", "pos")[field] for field in TAG_COLUMNS}
    )
    status = (
        when(col("reply").isNull(), "error")
        .when(col("answers").isNull(), "unparsed")
        .when(col("pos") >= array_size("answers"), "missing")
        .when(taxonomy.allows_all(), "ok")
        .otherwise("invalid")
    )
    count_mismatch = coalesce(
        array_size("answers") != array_size("review_ids"), lit(False)
    )
    with_status = aligned.withColumns(
        {"tag_status": status, "count_mismatch": count_mismatch}
    )
    return apply_fallback_tag(with_status, col("tag_status") == "ok").drop(
        "review_ids", "response_body", "reply", "answers"
    )


def is_usable() -> Column:
    """Return whether an `align_tags` row has a valid tag and comes from a reply with the expected answer count."""
    return (col("tag_status") == "ok") & ~col("count_mismatch")


def answer_order() -> Column:
    """Return a sort key that puts `align_tags` rows in the order they were sent."""
    return struct("call_id", "pos")


def get_latest_usable_tags(
    calls: DataFrame, taxonomy: Taxonomy, *extra_keys: str
) -> DataFrame:
    """Return the latest usable tag for each combination of non-null `review_id` and any `extra_keys`."""
    usable = align_tags(calls, taxonomy).filter(
        is_usable() & col("review_id").isNotNull()
    )
    keys = ["review_id", *extra_keys]
    return latest_per_key(
        usable.select(*keys, *TAG_COLUMNS, answer_order().alias("order")), keys, "order"
    ).drop("order")


def _answers() -> Column:
    """Parse `reply` into an array of structs with `is_object` and the four tag fields. Null if not a JSON array."""
    nodes = strict_json.elements(strict_json.parse(col("reply")))
    parsed_nodes = transform(
        nodes,
        lambda node: struct(
            strict_json.is_object(node).alias("is_object"),
            strict_json.members(node, *TAG_COLUMNS).alias("members"),
        ),
    )
    return transform(
        parsed_nodes,
        lambda answer: struct(
            answer["is_object"].alias("is_object"),
            *(
                strict_json.as_string(answer["members"][field]).alias(field)
                for field in TAG_COLUMNS
            ),
        ),
    )

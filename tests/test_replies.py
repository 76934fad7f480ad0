"""Test model response parsing. All responses, including the malformed ones, are synthetic."""

import json

from gripewatch.schemas import TAG_COLUMNS
from gripewatch.tagging import replies
from gripewatch.taxonomy import FALLBACK_TAG, STANDARD_TAXONOMY
from tests.compare import as_dicts, as_tuples
from tests.rows import TAG, calls, response

VALID_TAG_JSON = json.dumps(TAG)
THREE_TAGS_JSON = f"[{VALID_TAG_JSON}, {VALID_TAG_JSON}, {VALID_TAG_JSON}]"


def response_with_second_element(element) -> str:
    return response(json.dumps([TAG, element, TAG]))


def test_extract_reply_strips_code_fences_and_whitespace_once(spark):
    cases = {
        "\u3000```json\n[1]\n```\t": "[1]",
        "```[1]```": "[1]",
        "```json```[1]": "[1]",
        "```JSON [1]```": "JSON [1]",
        "``````[1]``````": "```[1]```",
        "See ```json [1]``` here": "See ```json [1]``` here",
        "````": "`",
        "```json": "",
    }
    calls_df = calls(spark, [{"response_body": response(text)} for text in cases])
    assert as_tuples(replies.extract_reply(calls_df), "reply") == [
        (reply,) for reply in cases.values()
    ]


def test_align_tags_sets_status_per_item_and_uses_fallback_unless_ok(spark):
    cases = [
        (response(THREE_TAGS_JSON[:9], THREE_TAGS_JSON[9:]), "ok ok ok", False),
        (
            response_with_second_element({**TAG, "review_id": "stolen"}),
            "ok ok ok",
            False,
        ),
        (
            response_with_second_element({**TAG, "root_cause": "Billing"}),
            "ok invalid ok",
            False,
        ),
        (
            response_with_second_element({**TAG, "sentiment": "high"}),
            "ok invalid ok",
            False,
        ),
        (
            response_with_second_element({**TAG, "urgency": None}),
            "ok invalid ok",
            False,
        ),
        (response_with_second_element(7), "ok invalid ok", False),
        (response_with_second_element(None), "ok invalid ok", False),
        (response_with_second_element(VALID_TAG_JSON), "ok invalid ok", False),
        (response_with_second_element([TAG]), "ok invalid ok", False),
        (response(f"[{VALID_TAG_JSON}, {VALID_TAG_JSON}]"), "ok ok missing", True),
        (response(json.dumps([TAG] * 4)), "ok ok ok", True),
        (response("[]"), "missing missing missing", True),
        (response(THREE_TAGS_JSON[:-1]), "unparsed unparsed unparsed", False),
        (response(THREE_TAGS_JSON[:-1] + ",]"), "unparsed unparsed unparsed", False),
        (
            response(f"{THREE_TAGS_JSON} Hope that helps."),
            "unparsed unparsed unparsed",
            False,
        ),
        (
            response(THREE_TAGS_JSON.replace('"', "'")),
            "unparsed unparsed unparsed",
            False,
        ),
        (response(VALID_TAG_JSON), "unparsed unparsed unparsed", False),
        (response(), "unparsed unparsed unparsed", False),
        (response(THREE_TAGS_JSON)[:-1], "error error error", False),
        (response(THREE_TAGS_JSON) + "}", "error error error", False),
        ('{"content": {"type": "text", "text": "[]"}}', "error error error", False),
        (None, "error error error", False),
    ]
    aligned_df = replies.align_tags(
        calls(spark, [{"response_body": body} for body, _, _ in cases]),
        STANDARD_TAXONOMY,
    )
    expected = [
        {
            "review_id": review_id,
            **(TAG if status == "ok" else FALLBACK_TAG),
            "tag_status": status,
            "count_mismatch": mismatch,
        }
        for _, statuses, mismatch in cases
        for review_id, status in zip("abc", statuses.split())
    ]
    assert (
        as_dicts(
            aligned_df.select("review_id", *TAG_COLUMNS, "tag_status", "count_mismatch")
        )
        == expected
    )


def test_parse_tags_keeps_last_duplicate_key_and_is_case_sensitive(spark):
    elements = [
        '{"summary": "first", "summary": "last"}',
        '{"summary": "first", "summary": 2}',
        '{"summary": "first", "summary": null}',
        '{"Summary": "other key", "extra": {"summary": "nested", "summary": 1}}',
        r'{"summary": "\u0022 quoted\" \\ \ud83d\ude00"}',
    ]
    parsed_df = replies.parse_tags(
        calls(spark, [{"response_body": response(f"[{','.join(elements)}]")}])
    )
    assert as_tuples(parsed_df, "summary") == [
        ("last",),
        (None,),
        (None,),
        (None,),
        ('" quoted" \\ 😀',),
    ]

"""Tests for batching, request building and model calls."""

import io
import json
import math
import os
import urllib.error
import urllib.request
from functools import partial
from itertools import count, groupby, pairwise

import pytest
from pyspark.errors import PythonException

from gripewatch.quality.calls import reply_health_daily
from gripewatch.schemas import LABEL_COLUMNS
from gripewatch.tagging import queries, savings
from gripewatch.tagging.calls import CallPolicy
from gripewatch.tagging.clients import (
    HttpClient,
    OutageDrillClient,
    Request,
    ServiceError,
)
from gripewatch.taxonomy import STANDARD_TAXONOMY
from tests.awkward import TEXTS
from tests.compare import as_tuples, run_sql
from tests.recording import KEYWORDS, RecordingClientFactory
from tests.rows import OTHER_TAG, TAG, calls, feed, response

# Dummy credential used only in tests.
SECRET = "made-up-key-123"


def test_requests_include_prompt_and_sorted_labels(spark, awkward):
    for row in queries.build_requests(spark, awkward).collect():
        request = json.loads(row.request)
        system_prompt = request.pop("system")
        assert request == {
            "model": "tagger-base-1",
            "max_tokens": 2000,
            "messages": [{"role": "user", "content": row.prompt}],
        }
        assert all(
            ", ".join(STANDARD_TAXONOMY.values(label)) in system_prompt
            for label in LABEL_COLUMNS
        )
        assert "under 15 words" in system_prompt and "JSON array" in system_prompt


@pytest.mark.parametrize("name", ["large_sample", "awkward", "empty"])
def test_text_budget_batches_respect_limits_and_pack_efficiently(spark, request, name):
    data_dir = request.getfixturevalue(name)
    sizes = run_sql(
        "SELECT feed_seq, coalesce(length(raw_text), 0) AS n FROM raw_feedback ORDER BY 1",
        data_dir,
    )
    rows = sorted(
        queries.batch_by_text_budget(spark, data_dir).collect(),
        key=lambda row: (row.batch_no, row.feed_seq),
    )
    assert sorted((row.feed_seq, row.n_chars) for row in rows) == [
        tuple(size.values()) for size in sizes
    ]

    batches = [list(batch) for _, batch in groupby(rows, lambda row: row.batch_no)]
    for batch in batches:
        assert [row.pos for row in batch] == list(range(len(batch)))
        assert len(batch) == 1 or (
            len(batch) <= 10 and sum(row.n_chars for row in batch) <= 1500
        )
    greedy_batches = []
    for size in sizes:
        if (
            not greedy_batches
            or len(greedy_batches[-1]) == 10
            or sum(greedy_batches[-1]) + size["n"] > 1500
        ):
            greedy_batches.append([])
        greedy_batches[-1].append(size["n"])
    assert len(batches) <= math.ceil(1.01 * len(greedy_batches))


def test_raw_text_cannot_inject_extra_prompt_items(spark, tmp_path):
    def echo_each_line(request):
        lines = json.loads(request.body)["messages"][0]["content"].split("\n")[2:]
        return response(
            json.dumps([{**TAG, "summary": line.partition(". ")[2]} for line in lines])
        )

    tagger = RecordingClientFactory(tmp_path, lambda: echo_each_line).tagger(spark)
    tagged_rows = tagger.tag(
        feed(spark, [{"raw_text": text} for text in TEXTS]), ["feed_seq"]
    ).collect()
    assert len(tagged_rows) == len(TEXTS)
    for row in tagged_rows:
        assert row.summary == f"[{row.review_id}] {row.raw_text}".replace(
            "\n", " "
        ).replace("\r", " ")


def test_rerun_sends_only_new_and_changed_rows_regardless_of_batch_size(
    spark, tmp_path
):
    recorder = RecordingClientFactory(tmp_path)
    first_run_df = recorder.tagger(spark).tag(feed(spark, [{}] * 25), ["review_id"])
    assert len(first_run_df.collect()) == len(first_run_df.collect()) == 25
    assert sorted(len(call["texts"]) for call in recorder.calls) == [5, 10, 10]

    updated_feed_df = feed(spark, [{"raw_text": "Now it is slow."}] + [{}] * 26)
    second_run_df = recorder.tagger(spark, batch_size=2).tag(
        updated_feed_df, ["review_id"]
    )
    assert recorder.sent_ids == sorted(
        ["FB-00000"] + [f"FB-{i:05d}" for i in range(27)]
    )
    assert sorted(as_tuples(second_run_df, "root_cause")) == [("billing",)] * 26 + [
        ("performance",)
    ]


def test_failed_run_preserves_saved_calls(spark, tmp_path):
    feed_df = feed(spark, [{}] * 12)
    policy = CallPolicy(concurrency=1, pause_seconds=0, calls_per_save=3)
    failing_tagger = RecordingClientFactory(tmp_path, budget=9).tagger(
        spark, batch_size=1, policy=policy
    )
    with pytest.raises(PythonException, match="refused the credentials"):
        failing_tagger.tag(feed_df, ["review_id"])
    saved_ids = [
        ids[0] for (ids,) in as_tuples(failing_tagger.log.read(), "review_ids")
    ]

    recorder = RecordingClientFactory(tmp_path)
    tagged_df = recorder.tagger(spark).tag(feed_df, ["review_id"])
    assert as_tuples(tagged_df, "tag_status") == [("ok",)] * 12
    assert saved_ids and all(
        recorder.sent_ids.count(review_id) == 1 for review_id in saved_ids
    )


def test_failed_batches_use_fallback_without_leaking_secrets_and_retry_on_next_run(
    spark, tmp_path
):
    def raise_connection_error(request):
        raise ConnectionError(f"could not sign in with {SECRET}")

    feed_df = feed(spark, [{}] * 3)
    failing_recorder = RecordingClientFactory(tmp_path, lambda: raise_connection_error)
    for _ in range(2):
        fallback_df = failing_recorder.tagger(spark).tag(feed_df, ["review_id"])
        assert (
            as_tuples(fallback_df, "root_cause", "tag_status")
            == [("other", "error")] * 3
        )
    assert len(failing_recorder.calls) == 2 * 3

    retry_tagger = RecordingClientFactory(tmp_path).tagger(spark)
    assert (
        as_tuples(retry_tagger.tag(feed_df, ["review_id"]), "root_cause", "tag_status")
        == [("billing", "ok")] * 3
    )
    assert SECRET not in repr(retry_tagger.log.read().collect())
    health_df = (
        reply_health_daily(retry_tagger.log.read(), STANDARD_TAXONOMY)
        .groupBy()
        .sum("n_calls", "n_failed")
    )
    assert as_tuples(health_df) == [(7, 6)]


def test_saved_invalid_response_is_retried_only_when_requested(spark, tmp_path):
    feed_df = feed(spark, [{"raw_text": "No rule matches this."}, {}])
    recorder = RecordingClientFactory(tmp_path)
    for resend_unusable in (False, False, True):
        recorder.tagger(spark, resend_unusable=resend_unusable).tag(
            feed_df, ["review_id"]
        )
    assert recorder.sent_ids == ["FB-00000", "FB-00000", "FB-00001"]


def test_job_saves_incrementally_and_worker_crash_repeats_only_unsaved_calls(
    spark, tmp_path
):
    def make_crash_once_client():
        client, call_counter = KEYWORDS.client(), count(1)

        def respond(request):
            if next(call_counter) == 260 and not (tmp_path / "died").exists():
                (tmp_path / "died").touch()
                os._exit(1)
            return client(request)

        return respond

    recorder = RecordingClientFactory(tmp_path, make_crash_once_client)
    policy = CallPolicy(concurrency=1, pause_seconds=0)
    tagged_df = recorder.tagger(spark, batch_size=1, policy=policy).tag(
        feed(spark, [{}] * 900), ["review_id"]
    )
    assert as_tuples(tagged_df, "tag_status") == [("ok",)] * 900
    assert len(recorder.calls) == 900 + 260 - policy.calls_per_save
    assert len({call["task"] for call in recorder.calls}) == 2
    assert len(list((tmp_path / "log").iterdir())) == math.ceil(
        900 / policy.calls_per_save
    )


def test_calls_respect_rate_and_concurrency_limits(spark, tmp_path):
    recorder = RecordingClientFactory(tmp_path)
    policy = CallPolicy(concurrency=2, pause_seconds=0.05)
    recorder.tagger(spark, batch_size=1, policy=policy).tag(
        feed(spark, [{}] * 12), ["review_id"]
    )
    sorted_calls = sorted((call["task"], call["at"]) for call in recorder.calls)
    assert len({task for task, _ in sorted_calls}) <= 2
    assert all(
        next_ts - ts >= 0.05
        for (task, ts), (next_task, next_ts) in pairwise(sorted_calls)
        if task == next_task
    )


def test_classify_batches_rerun_does_not_repeat_calls(spark, tmp_path):
    recorder = RecordingClientFactory(
        tmp_path, partial(OutageDrillClient, fail_once_every=2)
    )
    feed_df = feed(
        spark, [{"review_id": review_id} for review_id in ["a", "b", None, "c", "c"]]
    )
    for _ in range(2):
        outcomes = sorted(
            as_tuples(recorder.tagger(spark, batch_size=2).classify_batches(feed_df))
        )
        assert outcomes == [
            (0, 2, 3, "error", None),
            (1, 2, 1, "ok", ",c"),
            (2, 1, 2, "ok", "c"),
        ]
    assert len(recorder.calls) == 6


def test_missing_credentials_fail_the_job(spark, tmp_path):
    factory = partial(
        HttpClient, "https://model.invalid/", "A_VARIABLE_THAT_IS_NOT_SET"
    )
    with pytest.raises(PythonException, match="A_VARIABLE_THAT_IS_NOT_SET"):
        RecordingClientFactory(tmp_path, factory).tagger(spark).tag(
            feed(spark, [{}]), ["review_id"]
        )


def test_http_client_posts_body_and_raises_on_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.data != b"{}":
            raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, None)
        return io.BytesIO(
            json.dumps(
                [
                    request.get_method(),
                    request.get_header("X-key"),
                    request.get_header("X-version"),
                ]
            ).encode()
        )

    monkeypatch.setenv("TEST_MODEL_KEY", SECRET)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = HttpClient(
        "https://model.invalid/", "TEST_MODEL_KEY", "X-Key", {"X-Version": "1"}
    )
    assert json.loads(client(Request(0, [], [], "{}"))) == ["POST", SECRET, "1"]
    with pytest.raises(ServiceError, match="429"):
        client(Request(0, [], [], "[]"))


def test_resume_tagging_sends_only_ids_without_valid_response(spark, tmp_path):
    previous_calls_df = calls(
        spark,
        [
            {
                "review_ids": ["a", "b"],
                "response_body": response(json.dumps([OTHER_TAG, {}])),
            },
            {
                "review_ids": ["c", "a"],
                "response_body": response(json.dumps([OTHER_TAG])),
            },
        ],
    )
    feed_df = feed(spark, [{"review_id": review_id} for review_id in [*"abcdd", None]])
    recorder = RecordingClientFactory(tmp_path)
    for _ in range(2):
        tags = as_tuples(
            savings.resume_tagging(feed_df, previous_calls_df, recorder.tagger(spark)),
            "review_id",
            "root_cause",
            "origin",
        )
        assert sorted(tags) == [
            ("a", "performance", "saved"),
            *((review_id, "billing", "new") for review_id in "bcd"),
        ]
    assert recorder.sent_ids == ["b", "c", "d"]


def test_each_text_is_sent_once_across_runs(spark, tmp_path):
    recorder = RecordingClientFactory(tmp_path)
    for texts in (["slow", "Slow", "slow", None, ""], ["refund", "", "slow"]):
        feed_df = feed(spark, [{"raw_text": text} for text in texts])
        assert savings.tag_distinct_texts(
            feed_df, recorder.tagger(spark), str(tmp_path / "answers")
        ).count() == len(texts)
    assert sorted(text for call in recorder.calls for text in call["texts"]) == [
        "",
        "Slow",
        "refund",
        "slow",
    ]

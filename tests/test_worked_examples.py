"""Query tests on small synthetic datasets with hand-computed results, covering ties, boundaries and nulls."""

import json
from datetime import date, datetime, timedelta

import pytest

from gripewatch.analytics import queries as analytics
from gripewatch.detection import queries as detection
from gripewatch.detection.spikes import ANOMALY, NORMAL
from gripewatch.mining import queries as mining
from gripewatch.quality import queries as quality
from gripewatch.tagging import queries as tagging
from gripewatch.taxonomy import FALLBACK_TAG
from gripewatch.warehouse import queries as warehouse
from tests import rows
from tests.compare import as_tuples
from tests.rows import (
    AS_OF,
    OTHER_TAG,
    PERIODS,
    TAG,
    make_call_records,
    make_incoming_records,
    make_series_records,
    make_stored_records,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
RECENT_START = PERIODS.recent_start
UI_TAG = {**TAG, "root_cause": "ui_ux"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on an extract built from stored items and any additional tables."""

    def run_query(query, items=(), **tables):
        records = make_stored_records(items)
        extract_dir = rows.write_extract(
            tmp_path, **{"feedback": records, "feedback_tags": records, **tables}
        )
        return table(*as_tuples(query(spark, extract_dir)))

    return run_query


def table(*result_rows):
    """Sort rows and round floats so comparisons ignore row order and floating-point error."""
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in result_rows
        ),
        key=repr,
    )


def at(timestamp, count=1, **columns):
    return [{"created_at": timestamp, **columns}] * count


def make_call(ids, *tags, **columns):
    return {
        "review_ids": list(ids),
        "response_body": rows.response(json.dumps(tags)),
        **columns,
    }


def test_weekday_windows_are_end_exclusive_and_zero_fill_empty_weeks(run):
    def make_cause_items(root_cause, n_recent):
        timestamps = [RECENT_START - weeks * WEEK for weeks in (1, 2, 3, 4)] * 2 + [
            AS_OF - WEEK,
            RECENT_START - 9 * WEEK,
            AS_OF,
        ]
        return [
            {"created_at": timestamp, "root_cause": root_cause}
            for timestamp in timestamps + [RECENT_START] * n_recent
        ]

    items = (
        make_cause_items("billing", 3)
        + make_cause_items("ui_ux", 4)
        + at(AS_OF - SECOND, root_cause="new")
    )
    assert run(detection.anomaly_weekday_adjusted, items) == table(
        ("billing", 3, 1.0, 1.0, 2.0, NORMAL),
        ("ui_ux", 4, 1.0, 1.0, 3.0, ANOMALY),
        ("new", 1, 0.0, 0.0, None, NORMAL),
    )


def test_negative_share_shift_is_normal_at_threshold_and_has_null_score_for_zero_variance(
    run,
):
    def make_shifted_items(product, n):
        return at(RECENT_START, n, product=product) + at(
            RECENT_START - 2 * DAY, n, product=product, sentiment="Negative"
        )

    all_negative = at(AS_OF + WEEK, product="C") + at(
        RECENT_START - 2 * DAY, product="C"
    )
    without_baseline = at(AS_OF, product="D") + at(RECENT_START - SECOND, product="D")
    assert run(
        detection.negative_share_shift,
        make_shifted_items("A", 2)
        + make_shifted_items("B", 3)
        + all_negative
        + without_baseline,
    ) == table(
        ("A", 2, 2, 1.0, 0.0, 2.0, NORMAL),
        ("B", 3, 3, 1.0, 0.0, 6**0.5, ANOMALY),
        ("C", 1, 1, 1.0, 1.0, None, NORMAL),
    )


def test_detector_sweep_does_not_alert_when_score_equals_threshold(run):
    # With a daily mean of 2 and standard deviation of 1, ten items give z-scores of 8 (24h), 3 (48h) and 4/3 (72h).
    items = (
        at(datetime(2025, 5, 10, 12))
        + at(datetime(2025, 5, 11, 12), 3)
        + at(AS_OF - HOUR, 10)
        + at(AS_OF)
    )
    alerting_settings = {(24, 2), (24, 3), (24, 4), (24, 5), (48, 2)}
    settings = [
        (hours, threshold) for hours in (24, 48, 72) for threshold in (2, 3, 4, 5)
    ]
    expected = [
        (
            *setting,
            1,
            int(setting in alerting_settings),
            int(setting in alerting_settings),
        )
        for setting in settings
    ]
    assert run(detection.detector_sweep, items) == table(*expected)


def test_spike_drivers_break_ties_by_product_and_exclude_segments_without_excess(run):
    items = (
        make_series_records([14, 16], 42)
        + make_series_records([15, 15], 2, product="Usual")
        + at(AS_OF, 40, product="Atlas")
    )
    items += at(RECENT_START, source="review") + make_series_records(
        [1, 3], 8, root_cause="ui_ux"
    )
    assert run(detection.spike_drivers, items) == table(
        ("billing", 1, "Atlas", "ticket", 40, 0, 40.0),
        ("billing", 2, "Ledger", "ticket", 42, 30, 40.0),
        ("billing", 3, "Ledger", "review", 1, 0, 1.0),
    )


def test_flagged_samples_keep_latest_six_and_break_ties_lexicographically_by_id(run):
    items = make_series_records([1, 3], 0) + make_series_records(
        [1, 3], 8, root_cause="ui_ux"
    )
    items += [
        {"review_id": f"r{i}", "created_at": RECENT_START + i * SECOND}
        for i in range(7)
    ]
    items += at(AS_OF + DAY, review_id="FB-9", summary=None, urgency="low") + at(
        AS_OF + DAY, review_id="FB-10"
    )
    result = run(detection.flagged_samples, items)
    assert [row[2] for row in result] == ["FB-10", "FB-9", "r6", "r5", "r4", "r3"]
    assert result[1] == (
        "billing",
        2,
        "FB-9",
        AS_OF + DAY,
        "low",
        None,
        "Please refund me.",
    )


def test_trend_series_omits_empty_days_and_repeats_labels_across_years(run):
    items = (
        at(datetime(1970, 1, 1), root_cause="other")
        + at(datetime(2024, 5, 20))
        + [{}, {"root_cause": "Billing"}]
    )
    assert run(analytics.trend_series, items) == table(
        (date(1970, 1, 1), "01-01", 1, 0),
        (date(2024, 5, 20), "05-20", 1, 1),
        (date(2025, 5, 20), "05-20", 2, 1),
    )


def test_pain_by_product_breaks_ties_by_cause_descending_and_computes_shares_over_all_causes(
    run,
):
    items = [
        {},
        {**UI_TAG, "urgency": "medium"},
        {**UI_TAG, "urgency": "HIGH"},
        {"root_cause": "other", "urgency": ""},
    ]
    items += at(PERIODS.pain_start, root_cause="onboarding", urgency="low") + at(
        PERIODS.pain_start - SECOND
    )
    assert run(analytics.pain_by_product, items) == table(
        ("Ledger", 1, "ui_ux", 2, 3, 3 / 8),
        ("Ledger", 2, "billing", 1, 3, 3 / 8),
        ("Ledger", 3, "other", 1, 1, 1 / 8),
    )


def test_rolling_pain_spans_seven_calendar_days_and_ties_share_a_rank(run):
    items = at(datetime(2025, 5, 7)) + at(datetime(2025, 5, 13, 23), **UI_TAG)
    result = run(
        analytics.pain_rolling,
        items + at(datetime(2025, 3, 30), root_cause="other", urgency="low"),
    )
    assert len(result) == 3 * 45
    assert set(result) >= {
        (date(2025, 4, 6), "other", 0, -1, 1),
        (date(2025, 5, 13), "billing", 3, 3, 1),
        (date(2025, 5, 13), "ui_ux", 3, 3, 1),
        (date(2025, 5, 13), "other", 0, 0, 3),
        (date(2025, 5, 14), "billing", 0, -3, 2),
    }


def test_mix_cube_rounds_half_up_and_treats_empty_string_as_a_value(run):
    result = run(
        analytics.mix_cube,
        [{"source": ""}] + [{"sentiment": "neutral", "urgency": "low"}] * 15,
    )
    assert len(result) == 12
    assert set(result) >= {
        (7, None, None, None, 16, 1, 6.3),
        (5, None, "", None, 1, 1, 100.0),
        (0, "Ledger", "ticket", "billing", 15, 0, 0.0),
    }


def test_tag_history_starts_new_version_only_on_label_change(run):
    changes = [
        {},
        {"summary": "reworded"},
        UI_TAG,
        {"created_at": None},
        {"urgency": None},
    ]
    timestamps = [AS_OF, AS_OF + HOUR, *[AS_OF + DAY] * 3]
    tagged = make_incoming_records(
        {"review_id": "A", "delivered_at": timestamp, **row}
        for timestamp, row in zip(timestamps, changes)
    )
    assert run(warehouse.tag_history, tagged_feedback=tagged + tagged[:1]) == table(
        ("A", 1, "negative", "billing", "high", AS_OF, AS_OF + DAY, 2),
        ("A", 2, "negative", "ui_ux", "high", AS_OF + DAY, AS_OF + DAY, 1),
        ("A", 3, "negative", "billing", "high", AS_OF + DAY, None, 1),
    )


def test_load_audit_distinguishes_null_from_empty_and_time_change_from_date_change(run):
    stored = make_stored_records(
        {"review_id": review_id, "summary": None}
        for review_id in ("same", "empty", "moved", "untagged")
    )
    incoming = [
        {"review_id": "same", "summary": None},
        {"review_id": "same", "created_at": "2025-05-20T17:00:00"},
        {"review_id": "empty", "summary": "", "created_at": "2025-05-20 23:59:59"},
        {"review_id": "moved", "created_at": "2025-05-21 00:00:00", **UI_TAG},
        {"review_id": "untagged"},
        {"review_id": "new"},
    ]
    tables = {
        "feedback": stored,
        "feedback_tags": stored[:3],
        "tagged_feedback": make_incoming_records(incoming),
    }
    assert run(warehouse.load_change_audit, **tables) == table(
        ("same", "same", "same", "billing", "billing", False),
        ("empty", "update", "update", "billing", "billing", False),
        ("moved", "update", "update", "billing", "ui_ux", True),
        ("untagged", "same", "insert", None, "billing", False),
        ("new", "insert", "insert", None, "billing", False),
    )


def test_any_invalid_label_replaces_entire_tag_with_fallback(run):
    overrides = [
        {"review_id": None, "summary": None},
        {"urgency": "high "},
        {"sentiment": None},
        {"urgency": "neutral"},
    ]
    assert run(
        tagging.validate_tags, tagged_feedback=2 * make_incoming_records(overrides)
    ) == table(
        (0, None, True, "negative", "billing", "high", None),
        *((10 * i, f"FB-0000{i}", False, *FALLBACK_TAG.values()) for i in (1, 2, 3)),
    )


def test_retry_queue_counts_all_attempts_and_reports_latest_failure_reason(run):
    calls = [
        make_call("abc", TAG, {}, {}),
        make_call(["b", "b", None, "a"], http_status=500),
        make_call("cd", TAG),
    ]
    assert run(tagging.retry_queue, model_calls=make_call_records(calls)) == table(
        ("b", 3, 1, AS_OF, "error"),
        ("c", 2, 2, AS_OF, "count_mismatch"),
        ("d", 1, 2, AS_OF, "count_mismatch"),
    )


def test_tag_is_stale_only_if_latest_text_first_arrived_after_tagging(run):
    edits = {
        "edited": [("new", SECOND), ("new", DAY), (None, WEEK)],
        "resent": [("new", 0 * SECOND), ("new", DAY)],
        "undone": [("new", HOUR), ("Please refund me.", DAY)],
        "untimed": [("", SECOND)],
    }
    items = [
        {"review_id": review_id, "tagged_at": None if review_id == "untimed" else AS_OF}
        for review_id in edits
    ]
    feed = [
        {"review_id": review_id, "raw_text": text, "received_at": AS_OF + delay}
        for review_id in edits
        for text, delay in edits[review_id]
    ]
    assert run(
        tagging.stale_tags, items, raw_feedback=make_incoming_records(feed)
    ) == table(
        ("edited", 10, AS_OF + SECOND, AS_OF, "billing", "Please refund me.", "new"),
        ("untimed", 70, AS_OF + SECOND, None, "billing", "Please refund me.", ""),
    )


def test_feed_quality_finds_previous_records_across_days_and_treats_48_hour_delay_as_on_time(
    run,
):
    feed = [
        {"review_id": "A", "source": None, "received_at": AS_OF - DAY},
        {"review_id": "A", "source": None},
        {"review_id": "A", "source": ""},
        *[{"review_id": None}] * 2,
        {"created_at": "2025-02-30 00:00:00"},
        {"created_at": str(RECENT_START)},
        {"created_at": str(RECENT_START - SECOND)},
    ]
    assert run(
        quality.feed_quality_daily, raw_feedback=make_incoming_records(feed)
    ) == table(
        (date(2025, 5, 19), 1, 1, 0, 0, 1, 0, 0),
        (date(2025, 5, 20), 7, 3, 1, 1, 0, 1, 1),
    )


def test_token_usage_is_split_evenly_across_batch_and_attributed_to_latest_product(run):
    def make_call_with_usage(ids, **usage):
        return {
            "review_ids": ids,
            "http_status": 500,
            "response_body": rows.response(usage=usage),
        }

    calls = [
        make_call_with_usage(["a", "a", None, "z"], input_tokens=10, output_tokens="5"),
        make_call_with_usage([], input_tokens=99),
    ]
    calls.append({"review_ids": ["a"], "response_body": None})
    feed = make_incoming_records(
        {"review_id": "a", "product": product} for product in ("Old", "New")
    )
    assert run(
        quality.token_usage_by_product,
        model_calls=make_call_records(calls),
        raw_feedback=feed,
    ) == table(("m", "New", 3, 5.0, 0.0), ("m", "(unknown)", 2, 5.0, 0.0))


@pytest.fixture
def graded_calls():
    """Return three valid predictions (one misclassified, one with invalid ground truth) and a count-mismatch response."""
    ground_truth = [{"true_root_cause": "other"}, {}, {}, {"true_urgency": "High"}]
    calls = [
        make_call("abc", TAG, UI_TAG, TAG),
        make_call("ab", OTHER_TAG),
        make_call("a", http_status=500, model_name="idle"),
    ]
    feed = make_incoming_records(
        {"review_id": review_id, **labels}
        for review_id, labels in zip("aabc", ground_truth)
    )
    return {"raw_feedback": feed, "model_calls": make_call_records(calls)}


def test_accuracy_requires_all_ground_truth_labels_and_reports_count_mismatches_separately(
    run, graded_calls
):
    assert run(quality.tagger_accuracy, **graded_calls) == table(
        ("m", False, 2, 1.0, 0.5, 1.0, 0.5), ("m", True, 1, 0.0, 0.0, 0.0, 0.0)
    )


def test_confusion_matrix_validates_ground_truth_per_field(run, graded_calls):
    assert run(quality.tagger_confusion, **graded_calls) == table(
        ("m", "sentiment", "negative", "negative", 3, 1.0),
        ("m", "root_cause", "billing", "billing", 2, 2 / 3),
        ("m", "root_cause", "billing", "ui_ux", 1, 1 / 3),
        ("m", "urgency", "high", "high", 2, 1.0),
    )


def test_label_scores_cover_every_model_and_label_and_are_null_for_zero_denominator(
    run, graded_calls
):
    result = run(quality.tagger_label_scores, **graded_calls)
    assert len(result) == 2 * 16
    assert set(result) >= {
        ("m", "root_cause", "billing", 3, 2, 2, 1.0, 0.666666667, 0.8),
        ("m", "root_cause", "ui_ux", 0, 1, 0, 0.0, None, 0.0),
        ("idle", "urgency", "high", 0, 0, 0, None, None, None),
    }


def test_model_agreement_uses_latest_predictions_and_kappa_is_null_when_chance_agreement_is_one(
    run,
):
    calls = [
        make_call("abcd", *[UI_TAG] * 4),
        make_call("abcd", TAG, TAG, UI_TAG, UI_TAG),
    ]
    calls += [
        make_call("abcde", TAG, TAG, TAG, UI_TAG, TAG, model_name="Z"),
        make_call([None], TAG, model_name="apart"),
    ]
    assert run(quality.model_agreement, model_calls=make_call_records(calls)) == table(
        ("Z", "m", "sentiment", 4, 1.0, None),
        ("Z", "m", "root_cause", 4, 0.75, 0.5),
        ("Z", "m", "urgency", 4, 1.0, None),
    )


def test_keyword_rules_match_substrings_by_priority_and_weeks_start_on_monday(run):
    monday = datetime(2025, 5, 19)
    feed = [{"raw_text": "slow, nonrefundable", "received_at": monday - SECOND}]
    feed += [
        {"raw_text": text, "received_at": monday} for text in ("Refund", "syntax", None)
    ]
    feed += [{"true_root_cause": "Billing"}, {"review_id": None}]
    assert run(
        quality.keyword_baseline_weekly, raw_feedback=make_incoming_records(feed)
    ) == table(
        (date(2025, 5, 12), "billing", 1, 1, 1, 1.0),
        (date(2025, 5, 19), "billing", 3, 1, 0, 0.0),
    )


def test_tagging_coverage_assigns_first_matching_category(run):
    records = make_stored_records(
        [
            {},
            {**FALLBACK_TAG, "urgency": "?"},
            {"sentiment": "low"},
            {"summary": None},
            {},
        ]
    )
    result = run(
        quality.tagging_coverage, feedback=records[:-1], feedback_tags=records[1:]
    )
    assert result == table((AS_OF.date(), "ticket", 4, 1, 1, 1, 1, 25.0))


def test_summary_audit_assigns_first_matching_verdict_and_flags_fifteen_words_as_too_long(
    run,
):
    summaries = {"missing": " \t\r\n", "ok": "w\xa0w " * 14, "too_long": "w\n" * 15}
    items = [
        {"review_id": verdict, "summary": text} for verdict, text in summaries.items()
    ]
    copied_summaries = {"copied": "w " * 20, "defaulted": FALLBACK_TAG["summary"]}
    items += [
        {"review_id": verdict, "summary": text, "raw_text": text}
        for verdict, text in copied_summaries.items()
    ]
    max_word_counts = {
        "missing": 0,
        "ok": 14,
        "too_long": 15,
        "copied": 20,
        "defaulted": 3,
    }
    assert run(
        quality.summary_audit,
        [*items, {"review_id": "null", **UI_TAG, "summary": None}],
    ) == table(
        ("ui_ux", "missing", 1, 0, "null"),
        *(
            ("billing", verdict, 1, n, verdict)
            for verdict, n in max_word_counts.items()
        ),
    )


def test_label_consistency_normalizes_case_and_whitespace_and_breaks_majority_ties_alphabetically(
    run,
):
    items = [
        {"raw_text": "TRÈS  lent\n", **UI_TAG},
        {"raw_text": " très lent", "summary": None},
    ]
    items += [
        {"raw_text": "très lent", **FALLBACK_TAG},
        {"raw_text": "très lent!", **OTHER_TAG},
    ]
    items += [{"raw_text": ""}, {"raw_text": " ", **UI_TAG}]
    assert run(quality.label_consistency, items) == table(
        ("très lent", 2, 2, "billing", 1)
    )


def test_keywords_count_once_per_item_require_three_items_and_break_ties_by_code_point(
    run,
):
    items = [{"raw_text": text} for text in ["Fee fee, the 2Éclair"] * 3 + [""]]
    items += [
        {"raw_text": text, **UI_TAG} for text in ("the", "the rare", "the rare", "?")
    ]
    assert run(mining.cause_keywords, items) == table(
        ("billing", 1, "fee", 3, 0.75, 0.0), ("billing", 2, "éclair", 3, 0.75, 0.0)
    )


def test_emerging_terms_break_lift_ties_by_frequency_and_exclude_items_between_windows(
    run,
):
    items = (
        at(RECENT_START, 3, raw_text="old new")
        + at(AS_OF + DAY, 2, raw_text="old few")
        + at(AS_OF, raw_text="old old")
    )
    items += at(RECENT_START - 2 * DAY, raw_text="old") + at(
        RECENT_START - SECOND, raw_text="new few"
    )
    assert run(mining.emerging_terms, items) == table(
        ("billing", 1, "old", 6, 1, 1.0), ("billing", 2, "new", 3, 0, 1.0)
    )

"""Tests for analysis periods, the standard analyses and the report."""

import json
from datetime import datetime

import pytest

from gripewatch.analytics import pain
from gripewatch.analytics.condensed import pre_aggregate
from gripewatch.analytics.periods import Periods
from gripewatch.extract import Extract
from gripewatch.plans import report
from gripewatch.plans.analyse import run_report
from tests.compare import as_tuples
from tests.rows import (
    AS_OF,
    PERIODS,
    enriched,
    make_series_records,
    make_stored_records,
    write_extract,
)


def test_boundary_timestamps_fall_in_expected_windows(spark):
    windows = {
        "2024-02-06 23:59:59": "",
        "2024-02-07 00:00:00": "baseline",
        "2024-03-03 11:59:59": "baseline",
        "2024-03-03 12:00:00": "baseline pain",
        "2024-03-07 23:59:59": "baseline pain",
        "2024-03-08 00:00:00": "pain",
        "2024-03-08 11:59:59": "pain",
        "2024-03-08 12:00:00": "recent pain",
        "2024-03-11 00:00:00": "recent pain",
    }
    periods = Periods(datetime(2024, 3, 10, 12))
    df = enriched(
        spark,
        [
            {"created_at": datetime.fromisoformat(ts), "root_cause": ts}
            for ts in windows
        ],
    )
    filters = {
        "baseline": periods.baseline_window,
        "recent": periods.recent_window,
        "pain": periods.pain_window,
    }
    for name, window_filter in filters.items():
        assert as_tuples(window_filter(df), "root_cause") == [
            (ts,) for ts in windows if name in windows[ts]
        ]


def test_periods_reject_zero_length_window():
    with pytest.raises(ValueError, match="at least 1"):
        Periods(AS_OF, recent_hours=0)


def test_top_pain_breaks_ties_by_name_descending_and_defaults_urgency_weight_to_one(
    spark,
):
    urgencies = {"a_b_c": "high", "m": "medium", "x": "low", "y": "High", "z": ""}
    df = enriched(
        spark,
        [
            {"root_cause": cause, "urgency": urgency}
            for cause, urgency in urgencies.items()
        ],
    )
    expected = [
        (1, "a_b_c", "a b c", 3),
        (2, "m", "m", 2),
        (3, "z", "z", 1),
        (4, "y", "y", 1),
    ]
    assert as_tuples(pain.top_pain(df, PERIODS, k=4)) == expected


def test_pre_aggregation_preserves_results_when_two_windows_start_on_same_day(
    spark, awkward
):
    periods = Periods(
        datetime(2025, 5, 20, 9, 41, 7), recent_hours=50, baseline_days=20, pain_days=2
    )
    df = Extract(spark, awkward).enriched()
    direct, pre_aggregated = (
        report.standard_analyses(source, periods)
        for source in (df, pre_aggregate(df, periods))
    )
    for name in direct:
        assert direct[name].collect() == pre_aggregated[name].collect() != []


def test_report_overwrites_single_json_document_and_preserves_nulls(spark, tmp_path):
    path = tmp_path / "report.json"
    records = make_stored_records(
        make_series_records([2, 2], 7, root_cause="ui_ux", summary=None)
    )
    extract_dir = write_extract(tmp_path, feedback=records, feedback_tags=records)
    run_report(spark, extract_dir, PERIODS, str(path))
    assert json.loads(path.read_text())["sample_tickets"] == []

    run_report(spark, extract_dir, PERIODS, str(path), focus="ui_ux")
    document = json.loads(path.read_text())
    sections = [
        "daily_total",
        "daily_billing",
        "root_cause_mix",
        "pain_score",
        "anomaly",
        "sample_tickets",
        "total_rows",
    ]
    assert list(document) == sections
    assert document["daily_total"][0] == {"day": "2025-04-18", "n": 2}
    assert [(row["z_score"], row["flag"]) for row in document["anomaly"]] == [(None, 0)]
    assert [row["summary"] for row in document["sample_tickets"]] == [None] * 6
    assert document["total_rows"] == 11

"""Tests for the anomaly detectors, using time series small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from gripewatch.analytics.periods import Periods
from gripewatch.detection import baselines, explain, hindsight, shifts, spikes
from gripewatch.detection.spikes import ANOMALY, NORMAL
from tests.compare import as_tuples
from tests.rows import AS_OF, PERIODS, enriched, make_series_records

SERIES_CASES = {
    "spike": ([1, 3], 9),
    "on the threshold": ([1, 3], 8),
    "just above it": ([1, 301], 903),
    "drop": ([4, 6], 1),
    "flat": ([2, 2], 50),
    "one active day": ([3], 50),
    "new": ([], 50),
    "gone quiet": ([1, 3], 0),
}


def make_root_cause_series(spark, cases):
    return enriched(
        spark,
        [
            item
            for name, counts in cases.items()
            for item in make_series_records(*counts, root_cause=name)
        ],
    )


def test_detects_billing_spike_over_sparse_baseline(spark):
    gap_records = [{"created_at": PERIODS.recent_start - timedelta(hours=1)}] * 9
    records = (
        make_series_records(
            [0, 2, 1, 2, 1, 1, 0, 0, 1, 1, 2, 3, 1, 1, 4, 2, 1, 1, 5], 26
        )
        + gap_records
    )
    assert as_tuples(spikes.anomaly_zscore(enriched(spark, records), PERIODS)) == [
        ("billing", 26, 1.81, 1.18, 9.45, ANOMALY)
    ]


def test_threshold_is_strict_one_sided_and_applied_before_rounding(spark):
    assert as_tuples(
        spikes.anomaly_zscore(make_root_cause_series(spark, SERIES_CASES), PERIODS),
        "root_cause",
        "z_score",
        "flag",
    ) == [
        ("spike", 2.5, ANOMALY),
        ("just above it", 2.0, ANOMALY),
        ("on the threshold", 2.0, NORMAL),
        ("drop", -4.5, NORMAL),
        ("flat", None, NORMAL),
        ("one active day", None, NORMAL),
    ]


def test_z_score_rounds_half_away_from_zero(spark):
    df = make_root_cause_series(spark, {"up": ([1, 41], 83), "down": ([1, 41], 1)})
    assert as_tuples(spikes.anomaly_zscore(df, PERIODS), "z_score") == [
        (1.03,),
        (-1.03,),
    ]


def test_window_and_threshold_are_configurable(spark):
    df = make_root_cause_series(spark, {"cause": ([0, 0, 1, 3], 7)})
    periods = Periods(AS_OF, recent_hours=24)
    results = [
        as_tuples(spikes.anomaly_zscore(df, periods, threshold), "z_score", "flag")
        for threshold in (4.9, 5)
    ]
    assert results == [[(5.0, ANOMALY)], [(5.0, NORMAL)]]


def test_zero_filling_detects_new_causes_and_increases_over_flat_baseline(spark):
    cases = {
        "new": ([], 1),
        "flat and rising": ([2] * 30, 5),
        "flat": ([2] * 30, 4),
        "gone quiet": ([1, 3], 0),
    }
    flags = dict(
        as_tuples(
            baselines.anomaly_zero_filled(
                make_root_cause_series(spark, cases), PERIODS
            ),
            "root_cause",
            "flag",
        )
    )
    assert flags == {
        "new": "new cause",
        "flat and rising": ANOMALY,
        "flat": NORMAL,
        "gone quiet": NORMAL,
    }


def test_clipping_detects_spike_masked_by_baseline_outliers(spark):
    df = make_root_cause_series(
        spark,
        {
            "masked": ([1, 2] * 6 + [10, 40, 200], 12),
            "on the line": ([1, 1, 1, 1, 6], 1),
        },
    )
    assert set(as_tuples(spikes.anomaly_by_product(df, PERIODS), "flag")) == {(NORMAL,)}
    clipped = as_tuples(
        baselines.anomaly_clipped_baseline(df, PERIODS),
        "root_cause",
        "days_removed",
        "z_score",
        "flag",
    )
    assert sorted(clipped) == [
        ("masked", 3, 9.0, ANOMALY),
        ("on the line", 0, -0.75, NORMAL),
    ]


def test_backtest_excludes_tags_added_after_check_time(spark):
    yesterday = AS_OF - timedelta(days=1)
    late_tagged = [
        {"created_at": yesterday, "tagged_at": yesterday + timedelta(seconds=1)}
    ] * 20
    df = enriched(
        spark,
        [*make_series_records([1, 3], 0), {"created_at": yesterday}, *late_tagged],
    )
    checks = as_tuples(
        hindsight.anomaly_backtest(df, PERIODS, days=2),
        "checked_at",
        "n_last_48h",
        "flag",
    )
    assert sorted(checks) == [(yesterday, 1, NORMAL), (AS_OF, 21, ANOMALY)]


def test_burst_produces_single_episode_of_window_length(spark):
    burst_at = datetime(2025, 5, 1, 9, 30)
    df = enriched(
        spark, [*make_series_records([1, 3], 0), *[{"created_at": burst_at}] * 20]
    )
    episodes_df = hindsight.alert_episodes(df, PERIODS, since=datetime(2025, 4, 25))
    assert as_tuples(episodes_df) == [
        ("billing", datetime(2025, 5, 1, 10), datetime(2025, 5, 3, 9), 48, 8.0, False)
    ]


def test_cumulative_score_detects_gradual_increase_without_daily_spike(spark):
    counts = [2, 4] * 15 + [1, 4, 5, 5, 5, 5]
    df = enriched(
        spark,
        [
            {"created_at": AS_OF - timedelta(days=36 - day)}
            for day, n in enumerate(counts)
            for _ in range(n)
        ],
    )
    scores = as_tuples(
        shifts.slow_rise_alerts(df, PERIODS, days=6).orderBy("day"), "score", "alert"
    )
    assert scores == [
        (0, False),
        (0.5, False),
        (2, False),
        (3.5, False),
        (5, False),
        (6.5, True),
    ]


def test_banner_uses_thousands_separators_and_dash_for_null_score(spark):
    df = make_root_cause_series(spark, {"ui_ux": ([2, 2], 1200)})
    banner_df = explain.dashboard_banner(spikes.anomaly_zscore(df, PERIODS), df)
    assert as_tuples(banner_df) == [("ui ux", "1,200", "2.00", "—", "1,204")]


@pytest.mark.parametrize(
    ("focus", "shown"), [("drop", "drop"), ("gone quiet", "spike")]
)
def test_headline_uses_focus_cause_or_falls_back_to_highest_score(spark, focus, shown):
    anomalies_df = spikes.anomaly_zscore(
        make_root_cause_series(spark, SERIES_CASES), PERIODS
    )
    assert as_tuples(explain.headline_alert(anomalies_df, focus), "root_cause") == [
        (shown,)
    ]

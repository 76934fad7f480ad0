"""Test the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gripewatch.analytics import queries as analytics
from gripewatch.detection import queries as detection
from gripewatch.mining import queries as mining
from gripewatch.plans import queries as plans
from gripewatch.quality import queries as quality
from gripewatch.runtime.session import temporary_settings
from gripewatch.tagging import queries as tagging
from gripewatch.warehouse import queries as warehouse

WINDOWED_QUERIES = [
    analytics.pain_score,
    analytics.top_pain,
    analytics.pain_by_product,
    detection.anomaly_zscore,
    detection.baseline_stats,
    detection.anomaly_by_product,
    detection.anomaly_zero_filled,
    detection.anomaly_weekday_adjusted,
    detection.anomaly_clipped_baseline,
    detection.anomaly_backtest,
    detection.alert_episodes,
    detection.detector_sweep,
    detection.negative_share_shift,
    detection.slow_rise_alerts,
]
ALL_TIME_QUERIES = [
    analytics.daily_volume,
    analytics.root_cause_mix,
    analytics.trend_series,
    analytics.pain_rolling,
]

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query):
        query(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_all_steps(spark, sample, capsys, monkeypatch):
    """Return a function that captures the plans of a query and its intermediate writes, with untruncated scan paths."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    def explain(query):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample).explain()
        return capsys.readouterr().out.split("== Physical Plan ==")

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain


@pytest.mark.parametrize(
    "query",
    [
        detection.flagged_samples,
        mining.approx_frequent_phrases,
        plans.report_snapshot,
        quality.audit_sample,
    ],
)
def test_feedback_and_tags_are_joined_once(plans_of_all_steps, query):
    join_plans = [
        plan for plan in plans_of_all_steps(query) if "feedback_tags.parquet" in plan
    ]
    assert all(
        plan.count("/feedback.parquet") == plan.count("/feedback_tags.parquet") == 1
        for plan in join_plans
    )
    # Later steps may only look up text for IDs materialized by an earlier step.
    assert sum("transient-" not in plan for plan in join_plans) == 1


@pytest.mark.parametrize(
    "query", WINDOWED_QUERIES + ALL_TIME_QUERIES, ids=lambda query: query.__name__
)
def test_count_queries_scan_each_table_once_and_prune_text_columns(plan_of, query):
    plan = plan_of(query)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == 2 and not re.search(
        "raw_text|summary", "".join(read_schemas)
    )
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", plan)
    assert ("GreaterThanOrEqual(created_at" in plan) == (query in WINDOWED_QUERIES)


@pytest.mark.parametrize(
    "query",
    [quality.tagger_accuracy, quality.tagger_confusion, quality.model_agreement],
)
def test_filters_on_parsed_responses_do_not_reparse_json(plan_of, query):
    assert plan_of(query).count("from_json(") == plan_of(tagging.align_tags).count(
        "from_json("
    )


def test_sample_limit_is_applied_before_shuffle(plans_of_all_steps):
    assert re.search(
        r"row_number\(\), 6, Partial",
        "".join(plans_of_all_steps(detection.flagged_samples)),
    )


def test_feed_numbering_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of(tagging.assign_batches)


@pytest.mark.parametrize(
    "query",
    [warehouse.load_change_audit, quality.summary_audit, quality.feed_quality_daily],
)
def test_audits_shuffle_hashes_instead_of_raw_text(plan_of, query):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(query))
    assert shuffle_inputs and "raw_text" not in "".join(shuffle_inputs)

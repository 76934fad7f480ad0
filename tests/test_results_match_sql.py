"""Every query that SQL can state, against that SQL in DuckDB, on realistic, awkward and empty extracts."""

from functools import partial

import pytest

from gripewatch.analytics import queries as analytics
from gripewatch.analytics import sql as analytics_sql
from gripewatch.detection import queries as detection
from gripewatch.detection import sql as detection_sql
from gripewatch.mining import queries as mining
from gripewatch.mining import sql as mining_sql
from gripewatch.plans import queries as plans
from gripewatch.plans import sql as plans_sql
from gripewatch.quality import queries as quality
from gripewatch.quality import sql as quality_sql
from gripewatch.runtime.session import run_together
from gripewatch.sources import queries as sources
from gripewatch.sources import sql as sources_sql
from gripewatch.streaming import queries as streaming
from gripewatch.streaming import sql as streaming_sql
from gripewatch.tagging import queries as tagging
from gripewatch.tagging import sql as tagging_sql
from gripewatch.warehouse import queries as warehouse
from gripewatch.warehouse import sql as warehouse_sql
from tests.compare import as_dicts, assert_same_rows, run_sql

ORDERED_QUERIES = {
    analytics.daily_volume: analytics_sql.DAILY_VOLUME,
    analytics.daily_total: analytics_sql.DAILY_TOTAL,
    analytics.daily_focus: analytics_sql.DAILY_FOCUS,
    analytics.trend_series: analytics_sql.TREND_SERIES,
    analytics.root_cause_mix: analytics_sql.ROOT_CAUSE_MIX,
    analytics.baseline_window: analytics_sql.BASELINE_WINDOW,
    analytics.pain_score: analytics_sql.PAIN_SCORE,
    analytics.top_pain: analytics_sql.TOP_PAIN,
    detection.anomaly_zscore: detection_sql.ANOMALY_ZSCORE,
    sources.chronological: sources_sql.CHRONOLOGICAL,
}
UNORDERED_QUERIES = {
    plans.tag_feedback: plans_sql.TAG_FEEDBACK,
    plans.tag_from_labels: plans_sql.TAG_FROM_LABELS,
    plans.tag_backlog: plans_sql.TAG_BACKLOG,
    plans.load_warehouse: plans_sql.LOAD_WAREHOUSE,
    plans.query_loaded_warehouse: plans_sql.PRODUCT_TRIAGE,
    plans.warehouse_sql_access: plans_sql.TAG_COUNTS_BY_STAGE,
    plans.warehouse_retention: plans_sql.KEPT_AND_ARCHIVED,
    plans.export_feedback_csv: plans_sql.EXPORT_FEEDBACK_CSV,
    plans.run_analyses: plans_sql.RUN_ANALYSES,
    plans.report_snapshot: plans_sql.REPORT_SNAPSHOT,
    plans.feed_to_alerts_offline: plans_sql.FEED_TO_ALERTS_OFFLINE,
    plans.feed_to_report_with_model: plans_sql.FEED_TO_REPORT_WITH_MODEL,
    sources.csv_sink: sources_sql.NUMBERED_FEED,
    warehouse.create_warehouse: warehouse_sql.ENRICHED_FEEDBACK,
    warehouse.enriched_feedback: warehouse_sql.ENRICHED_FEEDBACK,
    warehouse.total_count: warehouse_sql.TOTAL_COUNT,
    warehouse.split_tagged: warehouse_sql.SPLIT_TAGGED,
    warehouse.upsert_feedback: warehouse_sql.UPSERT_FEEDBACK,
    warehouse.upsert_tags: warehouse_sql.UPSERT_TAGS,
    warehouse.check_constraints: warehouse_sql.CHECK_CONSTRAINTS,
    warehouse.load_change_audit: warehouse_sql.LOAD_CHANGE_AUDIT,
    warehouse.tag_history: warehouse_sql.TAG_HISTORY,
    warehouse.refresh_daily_counts: warehouse_sql.REFRESH_DAILY_COUNTS,
    tagging.assign_batches: tagging_sql.ASSIGN_BATCHES,
    tagging.build_prompts: tagging_sql.BUILD_PROMPTS,
    tagging.classify_batches: tagging_sql.CLASSIFY_BATCHES,
    tagging.extract_reply: tagging_sql.EXTRACT_REPLY,
    tagging.parse_tags: tagging_sql.PARSE_TAGS,
    tagging.align_tags: tagging_sql.ALIGN_TAGS,
    tagging.validate_tags: tagging_sql.VALIDATE_TAGS,
    tagging.default_invalid_tags: tagging_sql.DEFAULT_INVALID_TAGS,
    tagging.summary_lookup: tagging_sql.SUMMARY_LOOKUP,
    tagging.resume_tagging: tagging_sql.RESUME_TAGGING,
    tagging.tag_distinct_texts: tagging_sql.TAG_DISTINCT_TEXTS,
    tagging.stale_tags: tagging_sql.STALE_TAGS,
    tagging.retry_queue: tagging_sql.RETRY_QUEUE,
    analytics.mix_cube: analytics_sql.MIX_CUBE,
    analytics.recent_window: analytics_sql.RECENT_WINDOW,
    analytics.pain_by_product: analytics_sql.PAIN_BY_PRODUCT,
    analytics.pain_rolling: analytics_sql.PAIN_ROLLING,
    detection.baseline_stats: detection_sql.BASELINE_STATS,
    detection.recent_counts: detection_sql.RECENT_COUNTS,
    detection.recent_vs_baseline: detection_sql.RECENT_VS_BASELINE,
    detection.anomaly_by_product: detection_sql.ANOMALY_BY_PRODUCT,
    detection.anomaly_zero_filled: detection_sql.ANOMALY_ZERO_FILLED,
    detection.anomaly_weekday_adjusted: detection_sql.ANOMALY_WEEKDAY_ADJUSTED,
    detection.anomaly_clipped_baseline: detection_sql.ANOMALY_CLIPPED_BASELINE,
    detection.negative_share_shift: detection_sql.NEGATIVE_SHARE_SHIFT,
    detection.slow_rise_alerts: detection_sql.SLOW_RISE_ALERTS,
    detection.anomaly_backtest: detection_sql.ANOMALY_BACKTEST,
    detection.alert_episodes: detection_sql.ALERT_EPISODES,
    detection.detector_sweep: detection_sql.DETECTOR_SWEEP,
    detection.headline_alert: detection_sql.HEADLINE_ALERT,
    detection.dashboard_banner: detection_sql.DASHBOARD_BANNER,
    detection.flagged_samples: detection_sql.FLAGGED_SAMPLES,
    detection.spike_drivers: detection_sql.SPIKE_DRIVERS,
    quality.feed_quality_daily: quality_sql.FEED_QUALITY_DAILY,
    quality.reply_health_daily: quality_sql.REPLY_HEALTH_DAILY,
    quality.token_usage_by_product: quality_sql.TOKEN_USAGE_BY_PRODUCT,
    quality.tagger_accuracy: quality_sql.TAGGER_ACCURACY,
    quality.tagger_confusion: quality_sql.TAGGER_CONFUSION,
    quality.tagger_label_scores: quality_sql.TAGGER_LABEL_SCORES,
    quality.keyword_baseline_weekly: quality_sql.KEYWORD_BASELINE_WEEKLY,
    quality.model_agreement: quality_sql.MODEL_AGREEMENT,
    quality.tagging_coverage: quality_sql.TAGGING_COVERAGE,
    quality.summary_audit: quality_sql.SUMMARY_AUDIT,
    quality.label_consistency: quality_sql.LABEL_CONSISTENCY,
    mining.cause_keywords: mining_sql.CAUSE_KEYWORDS,
    mining.emerging_terms: mining_sql.EMERGING_TERMS,
    streaming.stream_ingest_feed: streaming_sql.CLEAN_FEED,
    streaming.stream_tag_feedback: streaming_sql.FEED_TAGS,
    streaming.stream_load_warehouse: streaming_sql.STREAMED_WAREHOUSE,
    streaming.stream_feed_to_alerts: streaming_sql.TOTALS_AND_ALERTS,
    streaming.stream_daily_volume: streaming_sql.CORRECTED_DAILY_VOLUME,
    streaming.stream_anomaly_alerts: detection_sql.ANOMALY_ZSCORE,
    streaming.stream_sliding_counts: streaming_sql.SLIDING_COUNTS,
    streaming.stream_urgent_bursts: streaming_sql.URGENT_BURSTS,
    streaming.stream_enrich: streaming_sql.TAG_ARRIVALS,
}


@pytest.mark.parametrize(
    "query", ORDERED_QUERIES | UNORDERED_QUERIES, ids=lambda query: query.__name__
)
def test_result_matches_sql(spark, sample, awkward, empty, query):
    def compare(folder):
        expected = run_sql((ORDERED_QUERIES | UNORDERED_QUERIES)[query], folder)
        assert_same_rows(
            as_dicts(query(spark.newSession(), folder)),
            expected,
            ordered=query in ORDERED_QUERIES,
        )

    run_together(
        spark, {folder: partial(compare, folder) for folder in (sample, awkward, empty)}
    )

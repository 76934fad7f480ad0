"""Tests for streaming jobs with out-of-order input, failures before a micro-batch is committed, and restarts."""

import tracemalloc
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from gripewatch.detection.spikes import ANOMALY, NORMAL
from gripewatch.detection.sql import ANOMALY_ZSCORE
from gripewatch.extract import TABLE_SCHEMAS, Extract
from gripewatch.sources.sql import IS_LOADABLE, IS_VALID
from gripewatch.streaming import sql
from gripewatch.streaming.alerts import LiveAlerts
from gripewatch.streaming.end_to_end import FeedToAlerts
from gripewatch.streaming.enrichment import TagArrivals, union_streams
from gripewatch.streaming.feed import FeedIngest, FeedTagging
from gripewatch.streaming.job import replay
from gripewatch.streaming.loads import LiveDailyVolume, WarehouseLoad
from gripewatch.streaming.windows import SlidingCounts, UrgentBursts
from gripewatch.tagging.calls import CallPolicy
from gripewatch.warehouse.queries import restore_warehouse
from gripewatch.warehouse.tables import Warehouse
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.recording import (
    KEYWORDS,
    MemoryTrackingClientFactory,
    RecordingClientFactory,
)
from tests.rows import (
    AS_OF,
    PERIODS,
    Record,
    enriched,
    make_incoming_records,
    make_series_records,
    stored,
    make_stored_records,
    write_parquet,
)


class FileStreamSource:
    """An input directory for one table and the Parquet file stream that reads it."""

    def __init__(self, spark: SparkSession, base_dir: Path, table: str) -> None:
        self._folder = base_dir / table
        self._schema = TABLE_SCHEMAS[table]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def deliver(self, records: list[Record]) -> DataFrame:
        write_parquet(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            records,
            self._schema,
        )
        return self.stream


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def stored_table(spark, awkward):
    return lambda name: partial(Extract(spark, awkward).table, name)


@pytest.fixture
def assert_survives_a_stop(spark, awkward, tmp_path, monkeypatch):
    """Check recovery by streaming tables in two random halves, failing after the first is applied to force a replay."""

    def assert_recovers(job, expected_sql, *tables):
        sources = [FileStreamSource(spark, tmp_path, table) for table in tables]
        stream = (
            union_streams(*(source.stream for source in sources))
            if len(tables) > 1
            else sources[0].stream
        )
        table_records = [
            pq.read_table(f"{awkward}/{table}.parquet").to_pylist() for table in tables
        ]
        for source, records in zip(sources, table_records):
            Random(len(records)).shuffle(records)
            source.deliver(records[::2])
        original_process = job.process

        def process_then_fail(_, batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(type(job), "process", process_then_fail)
            job.catch_up(stream)
        for source, records in zip(sources, table_records):
            source.deliver(records[1::2])
        assert_same_rows(as_dicts(job.catch_up(stream)), run_sql(expected_sql, awkward))

    return assert_recovers


def test_feed_ingest(spark, location, awkward, assert_survives_a_stop):
    job = FeedIngest(spark, location)
    assert_survives_a_stop(job, sql.CLEAN_FEED, "raw_feedback")
    invalid_rows = run_sql(
        f"SELECT feed_seq FROM raw_feedback WHERE NOT ({IS_VALID})", awkward
    )
    assert_same_rows(as_dicts(job.quarantine().select("feed_seq")), invalid_rows)


def test_feed_tagging(spark, location, tmp_path, assert_survives_a_stop):
    recorder = RecordingClientFactory(tmp_path)
    job = FeedTagging(spark, location, recorder.tagger(spark))
    assert_survives_a_stop(job, sql.FEED_TAGS, "raw_feedback")
    assert len(recorder.sent_ids) == job.result().count()


def test_tagging_task_memory_does_not_scale_with_micro_batch_size(
    spark, location, tmp_path
):
    memory_tracker = MemoryTrackingClientFactory(tmp_path)
    source = FileStreamSource(spark, tmp_path, "raw_feedback")
    peaks = []
    job = FeedTagging(
        spark,
        location,
        replace(
            RecordingClientFactory(tmp_path).tagger(spark),
            client_factory=memory_tracker,
        ),
    )
    records = make_incoming_records([{"raw_text": "Please refund me. " * 300}] * 8000)
    for batch in (records[:1000], records[1000:]):
        tags_df = job.catch_up(source.deliver(batch))
        peaks.append(memory_tracker.peak)
    assert as_tuples(tags_df, "tag_status") == [("ok",)] * len(records)
    assert peaks[1] < 2 * peaks[0]


def test_tagging_task_does_not_buffer_unsaved_responses_in_memory(
    spark, location, tmp_path
):
    n_calls = 2000
    padding = 20_000
    memory_usage_file = tmp_path / "held"

    def make_padded_client():
        client = KEYWORDS.client()
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        remaining_calls = iter(reversed(range(n_calls)))

        def respond(request):
            if next(remaining_calls) == 0:
                memory_usage_file.write_text(
                    str(
                        tracemalloc.get_traced_memory()[0]
                        + pa.total_allocated_bytes()
                        - baseline_bytes
                    )
                )
                tracemalloc.stop()
            return client(request) + " " * padding

        return respond

    single_save_policy = CallPolicy(
        concurrency=1, pause_seconds=0, calls_per_save=n_calls
    )
    tagger = RecordingClientFactory(tmp_path, make_padded_client).tagger(
        spark, batch_size=1, policy=single_save_policy
    )
    stream = FileStreamSource(spark, tmp_path, "raw_feedback").deliver(
        make_incoming_records([{}] * n_calls)
    )
    assert (
        as_tuples(FeedTagging(spark, location, tagger).catch_up(stream), "tag_status")
        == [("ok",)] * n_calls
    )
    assert [pq.read_metadata(file).num_rows for file in tmp_path.glob("log/*/*")] == [
        n_calls
    ]
    assert int(memory_usage_file.read_text()) < n_calls * padding / 4


def test_warehouse_load(spark, location, awkward, assert_survives_a_stop):
    warehouse_path = restore_warehouse(Extract(spark, awkward), location)
    assert_survives_a_stop(
        WarehouseLoad(spark, location, warehouse_path),
        sql.STREAMED_WAREHOUSE,
        "tagged_feedback",
    )
    invalid_rows = run_sql(
        f"SELECT DISTINCT load_seq FROM tagged_feedback WHERE NOT ({IS_LOADABLE})",
        awkward,
    )
    assert_same_rows(
        as_dicts(Warehouse.open(spark, warehouse_path).quarantine.select("load_seq")),
        invalid_rows,
    )


def test_feed_to_alerts_model_call_task_has_bounded_memory(spark, location, tmp_path):
    memory_tracker = MemoryTrackingClientFactory(tmp_path)
    text = "Please refund me. " * 300
    tagger = RecordingClientFactory(tmp_path).tagger(spark)
    job = FeedToAlerts(
        spark,
        location,
        f"{location}/warehouse",
        replace(tagger, client_factory=memory_tracker),
        lambda: PERIODS,
    )
    totals_df = job.catch_up(
        FileStreamSource(spark, tmp_path, "raw_feedback").deliver(
            make_incoming_records([{"raw_text": text}] * 8000)
        )
    )
    assert as_tuples(totals_df, "root_cause", "total") == [("billing", 8000)]
    assert memory_tracker.peak < 8000 * len(text) / 4


def test_feed_to_alerts(spark, location, awkward, tmp_path, assert_survives_a_stop):
    recorder = RecordingClientFactory(tmp_path)
    warehouse_path = restore_warehouse(Extract(spark, awkward), location)
    job = FeedToAlerts(
        spark, location, warehouse_path, recorder.tagger(spark), lambda: PERIODS
    )
    assert_survives_a_stop(job, sql.TOTALS_AND_ALERTS, "raw_feedback")
    invalid_rows = run_sql(
        f"SELECT feed_seq FROM raw_feedback WHERE NOT ({IS_VALID})", awkward
    )
    assert_same_rows(as_dicts(job.quarantine().select("feed_seq")), invalid_rows)


@pytest.mark.parametrize(
    ("owner", "stage"), [(Warehouse, "upsert"), (FeedToAlerts, "_publish")]
)
def test_feed_to_alerts_resumes_between_stages_without_repeating_model_calls(
    spark, tmp_path, monkeypatch, owner, stage
):
    def fail_stage(*args):
        raise OSError("stopped")

    recorder = RecordingClientFactory(tmp_path)
    rows = [
        {"created_at": str(item["created_at"])}
        for item in make_series_records([1, 3], 9)
    ]
    job = FeedToAlerts(
        spark,
        f"{tmp_path}/job",
        f"{tmp_path}/warehouse",
        recorder.tagger(spark),
        lambda: PERIODS,
    )
    stream = FileStreamSource(spark, tmp_path, "raw_feedback").deliver(
        make_incoming_records(rows)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(owner, stage, fail_stage)
        job.catch_up(stream)
    assert as_tuples(job.catch_up(stream)) == [("billing", 13, 9, 2.5, ANOMALY)]
    assert as_tuples(job.alert_log(), "previous_flag", "flag") == [(NORMAL, ANOMALY)]
    assert len(recorder.sent_ids) == 13


def test_live_daily_volume(spark, location, assert_survives_a_stop):
    assert_survives_a_stop(
        LiveDailyVolume(spark, location), sql.CORRECTED_DAILY_VOLUME, "tagged_feedback"
    )


def test_live_alerts(spark, location, stored_table, assert_survives_a_stop):
    job = LiveAlerts(spark, location, stored_table("feedback"), lambda: PERIODS)
    assert_survives_a_stop(job, ANOMALY_ZSCORE, "feedback_tags")


def test_sliding_counts(spark, location, stored_table, assert_survives_a_stop):
    assert_survives_a_stop(
        SlidingCounts(spark, location, stored_table("feedback_tags")),
        sql.SLIDING_COUNTS,
        "feedback",
    )


def test_urgent_bursts(spark, location, stored_table, assert_survives_a_stop):
    assert_survives_a_stop(
        UrgentBursts(spark, location, stored_table("feedback_tags")),
        sql.URGENT_BURSTS,
        "feedback",
    )


def test_tag_arrivals(spark, location, assert_survives_a_stop):
    assert_survives_a_stop(
        TagArrivals(spark, location), sql.TAG_ARRIVALS, "feedback", "feedback_tags"
    )


def test_item_tagged_twice_takes_all_fields_from_earliest_tag(
    spark, location, tmp_path
):
    tags = [
        {
            "review_id": "A",
            "root_cause": "ui_ux",
            "urgency": "high",
            "tagged_at": AS_OF + timedelta(days=3),
        },
        {
            "review_id": "A",
            "root_cause": "billing",
            "urgency": "medium",
            "tagged_at": AS_OF,
        },
    ]
    item_stream = FileStreamSource(spark, tmp_path, "feedback").deliver(
        make_stored_records(tags[:1])
    )
    tag_stream = FileStreamSource(spark, tmp_path, "feedback_tags").deliver(
        make_stored_records(tags)
    )
    joined_df = TagArrivals(spark, location).catch_up(
        union_streams(item_stream, tag_stream)
    )
    assert as_tuples(joined_df, "status", "root_cause", "urgency") == [
        ("on_time", "billing", "medium")
    ]


def test_live_alerts_use_exact_recent_window_boundary_as_time_advances(
    spark, location, tmp_path
):
    boundary_items = [
        {"created_at": PERIODS.recent_start + timedelta(minutes=minutes)}
        for minutes in (10, 20, 40)
    ]
    items = make_series_records([1, 3], 0) + boundary_items + [{}]
    (feedback_df, _), records = stored(spark, items), make_stored_records(items)
    source = FileStreamSource(spark, tmp_path, "feedback_tags")
    for minutes, batch in ((20, records[:-1]), (21, records[-1:])):
        get_periods = partial(
            replace, PERIODS, as_of=AS_OF + timedelta(minutes=minutes)
        )
        alerts_df = LiveAlerts(
            spark, location, lambda: feedback_df, get_periods
        ).catch_up(source.deliver(batch))
        assert as_tuples(alerts_df, "n_last_48h") == [(2,)]


def test_alert_log_has_one_row_per_flag_change(spark, location, tmp_path):
    batches = [
        make_series_records([1, 3], 2),
        make_series_records([], 9),
        make_series_records([], 1),
        make_series_records([0, 0, 40], 0),
    ]
    items = [item for batch in batches for item in batch]
    (feedback_df, _), records = stored(spark, items), iter(make_stored_records(items))
    job = LiveAlerts(spark, location, lambda: feedback_df, lambda: PERIODS)
    source = FileStreamSource(spark, tmp_path, "feedback_tags")
    for batch in batches:
        job.catch_up(source.deliver([next(records) for _ in batch]))
    changes = as_tuples(job.alert_log(), "batch_id", "previous_flag", "flag")
    assert sorted(changes) == [(1, NORMAL, ANOMALY), (3, ANOMALY, NORMAL)]


def test_late_item_exactly_two_hours_from_two_bursts_merges_them(
    spark, location, tmp_path
):
    items = [
        {"created_at": AS_OF + timedelta(hours=hours)} for hours in (0, 1, 5, 6, 3, -1)
    ]
    tags_df = enriched(spark, items)
    records = make_stored_records(items)
    job = UrgentBursts(spark, location, lambda: tags_df)
    source = FileStreamSource(spark, tmp_path, "feedback")
    assert as_tuples(job.catch_up(source.deliver(records[:4])), "n") == [(2,), (2,)]
    merged = as_tuples(
        job.catch_up(source.deliver(records[4:])), "started_at", "ended_at", "n"
    )
    assert merged == [(AS_OF - timedelta(hours=1), AS_OF + timedelta(hours=6), 6)]


@pytest.mark.parametrize("partitions", [1, 2, 8])
def test_replay_emits_each_row_once_across_multiple_micro_batches(
    spark, location, partitions
):
    stream = replay(spark.range(100, numPartitions=partitions))
    query = (
        stream.writeStream.format("noop")
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert sum(batch_sizes) == 100 and 3 <= len(batch_sizes) <= 4

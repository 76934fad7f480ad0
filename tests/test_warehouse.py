"""Tests for warehouse loads, including atomicity on failure and idempotency on rerun."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from gripewatch.detection.spikes import anomaly_zscore
from gripewatch.extract import Extract
from gripewatch.operators.small_tables import small_table
from gripewatch.plans.load import load_warehouse
from gripewatch.runtime import files
from gripewatch.schemas import LONG, TAG_COLUMNS, schema_of
from gripewatch.warehouse.constraints import ConstraintViolation, check_constraints
from gripewatch.warehouse.daily_counts import DailyCounts
from gripewatch.warehouse.enriched import ITEM_ATTRIBUTE_COLUMNS, enrich
from gripewatch.warehouse.retention import apply_retention
from gripewatch.warehouse.snapshots import MAX_FOLDERS, Snapshot, Table
from gripewatch.warehouse.tables import Warehouse
from tests.compare import as_dicts, as_tuples, assert_same_rows
from tests.metrics import sum_plan_metric
from tests.rows import AS_OF, PERIODS, enriched, stored, tagged

EARLIER = AS_OF - timedelta(days=3)
NUMBERS_TABLES = {"numbers": Table(schema_of(id=LONG, n=LONG), ("id",))}


@pytest.fixture
def location(spark, tmp_path):
    feedback_df, tags_df = stored(
        spark, [{"review_id": review_id, "tagged_at": EARLIER} for review_id in "AB"]
    )
    Warehouse.create(spark, str(tmp_path), (feedback_df, tags_df))
    return str(tmp_path)


@pytest.fixture
def corrections(spark):
    rows = [
        {"review_id": "B", "created_at": str(EARLIER), "summary": None},
        {"review_id": "C", "summary": "first"},
        {"review_id": "C", "summary": "second", "root_cause": "unheard of"},
        {"review_id": "C", "summary": "third", "created_at": "yesterday"},
        {"review_id": "A", "urgency": None},
    ]
    return tagged(spark, rows)


def read_warehouse_state(spark, location):
    contents_df = Warehouse.open(spark, location).contents()
    return sorted(
        as_tuples(contents_df, "review_id", "created_at", "summary", "tagged_at")
    )


def test_load_upserts_latest_valid_version_and_is_idempotent(
    spark, location, corrections
):
    for _ in range(2):
        assert load_warehouse(spark, corrections, location, AS_OF) == 3
        assert read_warehouse_state(spark, location) == [
            ("A", AS_OF, "Wants money back.", EARLIER),
            ("B", EARLIER, None, AS_OF),
            ("C", AS_OF, "second", AS_OF),
        ]
        rejected = as_tuples(
            Warehouse.open(spark, location).quarantine, "review_id", "reason"
        )
        assert sorted(rejected) == [("A", "null_urgency"), ("C", "bad_created_at")]
    view = f"{Warehouse.open(spark, location).namespace}.v_feedback_enriched"
    assert (
        spark.sql(f"SELECT count(*) FROM {view} WHERE root_cause = 'billing'").first()[
            0
        ]
        == 2
    )


def test_each_load_is_visible_to_other_sessions_through_catalog(
    spark, tmp_path, corrections
):
    other_session = spark.newSession()
    location = str(tmp_path / "a ware`house")
    Warehouse.create(spark, location, namespace="support")
    assert other_session.table("support.v_feedback_enriched").isEmpty()
    load_warehouse(spark, corrections, location, AS_OF)
    assert sorted(
        as_tuples(other_session.table("support.feedback_tags"), "review_id", "summary")
    ) == [
        ("B", None),
        ("C", "second"),
    ]
    load_warehouse(
        spark,
        tagged(spark, [{"review_id": "B", "raw_text": "new", "summary": "new"}]),
        location,
        AS_OF,
    )
    warehouse = Warehouse.open(spark, location)
    for name, expected_df in {
        "feedback": warehouse.feedback,
        "v_feedback_enriched": warehouse.enriched,
    }.items():
        assert_same_rows(
            as_dicts(other_session.table(f"support.{name}")), as_dicts(expected_df)
        )


def test_pinned_snapshot_is_isolated_from_later_loads(spark, location, corrections):
    pinned_path = Extract(spark, location).pinned()
    load_warehouse(spark, corrections, location, AS_OF)
    assert [
        Extract(spark, path).enriched().count() for path in (pinned_path, location)
    ] == [2, 3]


def test_new_warehouse_clusters_last_48_hours_into_few_files(
    spark, many_tasks, tmp_path
):
    items = [{"created_at": AS_OF - timedelta(hours=7 * i % 2000)} for i in range(2000)]
    Warehouse.create(spark, str(tmp_path), stored(spark, items))
    for table in ("feedback", "feedback_tags"):
        max_timestamps = [
            max(pq.read_table(file)["created_at"].to_pylist())
            for file in tmp_path.glob(f"{table}/*/*.parquet")
        ]
        assert (
            len(max_timestamps) == 8
            and sum(ts >= PERIODS.recent_start for ts in max_timestamps) == 1
        )


def test_retention_shuffles_only_upserted_rows_and_keeps_files_sorted_by_time(
    spark, many_tasks, tmp_path, monkeypatch
):
    items = [{"created_at": AS_OF - timedelta(hours=i)} for i in range(2000)]
    updated_timestamps = {"FB-00000": AS_OF - timedelta(days=60), "FB-01999": AS_OF}
    locations = [str(tmp_path / "warehouse"), str(tmp_path / "archive")]
    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    Warehouse.create(spark, locations[0], stored(spark, items))
    corrections = [
        {"review_id": review_id, "created_at": str(ts)}
        for review_id, ts in updated_timestamps.items()
    ]
    load_warehouse(spark, tagged(spark, corrections), locations[0], AS_OF)
    rows_before = as_dicts(Warehouse.open(spark, locations[0]).contents())

    def measure_and_write(writer, path):
        if path.startswith(tuple(locations)):
            shuffle_counts.append(sum_plan_metric(writer._df, "shuffleRecordsWritten"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    apply_retention(spark, *locations, AS_OF)
    assert len(shuffle_counts) == 4 and 0 < max(shuffle_counts) <= 5 * len(
        updated_timestamps
    )

    for location, is_retained in zip(locations, (True, False)):
        expected = [
            row
            for row in rows_before
            if (row["created_at"] >= AS_OF - timedelta(days=45)) == is_retained
        ]
        assert_same_rows(as_dicts(Warehouse.open(spark, location).contents()), expected)
    for file in tmp_path.glob("*/feedback*/*/*.parquet"):
        timestamps = pq.read_table(file)["created_at"].to_pylist()
        assert timestamps == sorted(timestamps) and len(timestamps) < len(items) / 4


def test_retention_archives_expired_items_recovers_from_failure_and_vacuums_own_files(
    spark, tmp_path, monkeypatch
):
    cutoff = AS_OF - timedelta(days=45)
    created_at_by_id = {
        "old": cutoff - timedelta(seconds=1),
        "border": cutoff,
        "orphan": cutoff - timedelta(days=9),
    }
    feedback_df, tags_df = stored(
        spark,
        [
            {"review_id": review_id, "created_at": ts}
            for review_id, ts in created_at_by_id.items()
        ],
    )
    locations = [str(tmp_path / "warehouse"), str(tmp_path / "archive")]
    Warehouse.create(
        spark, locations[0], (feedback_df.filter("review_id <> 'orphan'"), tags_df)
    )

    def read_review_ids():
        return [
            [row[0] for row in read_warehouse_state(spark, path)] for path in locations
        ]

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "replace")
        apply_retention(spark, *locations, AS_OF)
    assert read_review_ids()[0] == ["border", "old", "orphan"]
    assert [apply_retention(spark, *locations, AS_OF) for _ in range(2)] == [
        (1, []),
        (0, []),
    ]
    assert read_review_ids() == [["border", "orphan"], ["old"]]
    assert len(list(tmp_path.glob("warehouse/feedback*/*"))) == 2

    load_warehouse(spark, tagged(spark, [{"review_id": "old"}]), locations[0], AS_OF)
    apply_retention(spark, *locations, AS_OF)
    assert read_review_ids() == [["border", "old", "orphan"], []]


def test_superseded_folders_from_another_run_are_reported_but_not_deleted(
    spark, tmp_path
):
    snapshot = Snapshot.latest(spark, str(tmp_path / "earlier"), NUMBERS_TABLES)
    for _ in range(2):
        snapshot = snapshot.commit(
            replacements={"numbers": spark.range(2).selectExpr("id", "1 AS n")}
        )
    copied_dir = shutil.copytree(tmp_path / "earlier", tmp_path / "inherited")
    superseded_paths = Snapshot.latest(
        spark, str(copied_dir), NUMBERS_TABLES
    ).free_superseded()
    assert (
        sorted(superseded_paths) == sorted(map(str, copied_dir.glob("*/00000001*")))
        and len(superseded_paths) == 2
    )


def test_load_failure_before_publish_leaves_both_tables_unchanged(
    spark, location, corrections, monkeypatch
):
    def fail_publish(*args):
        raise OSError("stopped")

    state_before = read_warehouse_state(spark, location)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish", fail_publish)
        load_warehouse(spark, corrections, location, AS_OF)
    assert read_warehouse_state(spark, location) == state_before
    assert load_warehouse(spark, corrections, location, AS_OF) == 3


def test_tagged_items_match_join_after_load_and_skip_join_after_compaction(
    spark, awkward, tmp_path, capsys
):
    extract = Extract(spark, awkward)
    columns = ("review_id", *ITEM_ATTRIBUTE_COLUMNS, *TAG_COLUMNS)
    Warehouse.create(spark, str(tmp_path), extract.stored())
    load_warehouse(spark, extract.path("tagged_feedback"), str(tmp_path), AS_OF)
    warehouse = Warehouse.open(spark, str(tmp_path))
    joined_rows = as_dicts(enrich(warehouse.feedback, warehouse.tags).select(*columns))
    assert_same_rows(as_dicts(warehouse.tagged_items.select(*columns)), joined_rows)

    anomaly_zscore(
        Warehouse(warehouse.snapshot.compact()).tagged_items, PERIODS
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" not in plan and "GreaterThanOrEqual(created_at" in plan


def test_create_preserves_rows_of_existing_warehouse(spark, location):
    Warehouse.create(spark, location, stored(spark, [{}] * 5))
    assert [row[0] for row in read_warehouse_state(spark, location)] == ["A", "B"]


@pytest.mark.parametrize(
    ("rows", "rule"),
    [
        ([{"review_id": "A"}] * 2, "duplicate_review_id"),
        ([{"urgency": None}], "null_urgency"),
    ],
)
def test_rows_violating_constraints_are_not_published(spark, tmp_path, rows, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        Warehouse.create(spark, str(tmp_path), stored(spark, rows))
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))


def test_check_constraints_counts_violations_in_stored_tables(spark):
    feedback_df, _ = stored(
        spark,
        [{"review_id": "A"}] * 3
        + [{"review_id": None, "product": None}] * 2
        + [{"source": ""}],
    )
    _, tags_df = stored(spark, [{"review_id": review_id} for review_id in "AZZ"])
    assert sorted(
        as_tuples(check_constraints(feedback_df, tags_df).filter("n_violations > 0"))
    ) == [
        ("feedback", "duplicate_review_id", 1),
        ("feedback", "null_product", 2),
        ("feedback", "null_review_id", 2),
        ("feedback_tags", "duplicate_review_id", 1),
        ("feedback_tags", "orphan_tag", 2),
    ]


def test_latest_commit_is_found_after_older_commits_are_deleted(spark, tmp_path):
    snapshot = Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES)
    for batch_id in range(12):
        snapshot = snapshot.commit(batch_id=batch_id)
    min((tmp_path / "_commits").glob("*.json")).unlink()
    assert Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES) == snapshot


@pytest.mark.parametrize("hint", [b"1", b"99", b""])
def test_latest_commit_is_found_despite_incorrect_version_hint(spark, tmp_path, hint):
    snapshot = (
        Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES).commit().commit().commit()
    )
    files.publish(spark, f"{tmp_path}/_commits/_hint", hint, replace=True)
    assert Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES) == snapshot


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    base_snapshot = Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES)
    base_snapshot.commit(upserts={"numbers": spark.range(2).selectExpr("id", "1 AS n")})
    with pytest.raises(Py4JJavaError, match="already exists"):
        base_snapshot.commit(
            upserts={"numbers": spark.range(5).selectExpr("id", "2 AS n")}
        )
    assert (
        Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES).read("numbers").count()
        == 2
    )


@pytest.mark.parametrize(("size", "folders_left"), [(10, 1), (50_000, 2)])
def test_compaction_merges_folders_without_rewriting_large_table_for_small_upserts(
    spark, tmp_path, size, folders_left
):
    base_snapshot = Snapshot.latest(spark, str(tmp_path), NUMBERS_TABLES).commit(
        upserts={"numbers": spark.range(size).selectExpr("id", "0 AS n")}
    )
    current_snapshot = base_snapshot
    for step in range(1, MAX_FOLDERS + 1):
        updates_df = small_table(
            spark,
            [{"id": 0, "n": step}, {"id": -step, "n": step}],
            NUMBERS_TABLES["numbers"].schema,
        )
        current_snapshot = current_snapshot.commit(upserts={"numbers": updates_df})
    assert len(current_snapshot.folders["numbers"]) == folders_left

    expected = {0: MAX_FOLDERS} | {-step: step for step in range(1, MAX_FOLDERS + 1)}
    for snapshot in (current_snapshot, current_snapshot.compact()):
        assert dict(as_tuples(snapshot.read("numbers").filter("n > 0"))) == expected
        assert snapshot.read("numbers").count() == size + MAX_FOLDERS
    assert base_snapshot.read("numbers").count() == size


def test_daily_counts_apply_load_idempotently(spark, tmp_path, corrections):
    counts = DailyCounts(spark, str(tmp_path))
    counts.rebuild(enriched(spark, [{"review_id": review_id} for review_id in "AB"]))
    for _ in range(2):
        counts.apply(corrections)
        assert sorted(as_tuples(counts.read())) == [
            (EARLIER.date(), "billing", 1, 3),
            (AS_OF.date(), "billing", 1, 3),
            (AS_OF.date(), "unheard of", 1, 3),
        ]

"""End-to-end tests that run CLI commands in sequence, as a user would."""

import csv
import json
from datetime import datetime, timedelta

import pytest

from gripewatch.cli import main
from gripewatch.mining.sql import CAUSE_KEYWORDS
from gripewatch.plans import end_to_end, tag
from gripewatch.schemas import FEEDBACK_COLUMNS, TAG_COLUMNS
from gripewatch.tagging.clients import OutageDrillClient
from gripewatch.taxonomy import FALLBACK_TAG
from gripewatch.warehouse.tables import Warehouse
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.recording import RecordingClientFactory
from tests.rows import AS_OF, PERIODS, feed, stored


@pytest.fixture
def run(spark):
    def run_command(*args, **options):
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


def service_down():
    return OutageDrillClient(fail_always_every=1)


def read_records(directory):
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_root_causes(spark, warehouse_path):
    return as_tuples(
        Warehouse.open(spark, str(warehouse_path)).contents(), "review_id", "root_cause"
    )


def test_stepwise_and_single_runs_detect_synthetic_burst(run, sample, tmp_path):
    raw, tagged, warehouse, report = (
        tmp_path / name for name in ("raw", "tagged", "warehouse", "report.json")
    )
    run(
        "synth",
        templates=f"{sample}/burst_templates.parquet",
        output=raw,
        product="Ledger",
        as_of=AS_OF,
    )
    run("tag-offline", input=raw, output=tagged)
    run("load", input=tagged, warehouse=warehouse, as_of=AS_OF)
    run("compact", warehouse=warehouse)
    run("analyse", warehouse=warehouse, output=tmp_path / "analyses", as_of=AS_OF)
    run("report", warehouse=warehouse, output=report, as_of=AS_OF)
    run("export", warehouse=warehouse, output=tmp_path / "export")

    assert list(read_records(tagged)[0]) == [*FEEDBACK_COLUMNS, *TAG_COLUMNS]
    assert read_records(tmp_path / "export") == [
        {name: row[name] for name in FEEDBACK_COLUMNS} for row in read_records(raw)
    ]
    analyses = {path.name for path in (tmp_path / "analyses").iterdir()}
    assert analyses == {
        "daily_volume",
        "root_cause_mix",
        "anomaly_zscore",
        "pain_score",
    }
    document = json.loads(report.read_text())
    assert document["total_rows"] == 204
    assert (document["anomaly"][0]["root_cause"], document["anomaly"][0]["flag"]) == (
        "billing",
        1,
    )

    for _ in range(2):
        run(
            "run-offline",
            input=raw,
            warehouse=tmp_path / "second",
            output=tmp_path / "results",
            as_of=AS_OF,
        )
        assert (
            json.loads((tmp_path / "results" / "report.json").read_text()) == document
        )


def test_tag_then_load_matches_single_run_on_dirty_feed(spark, run, sample, tmp_path):
    raw = f"{sample}/raw_feedback.parquet"
    run("tag-offline", input=raw, output=tmp_path / "tagged")
    run("load", input=tmp_path / "tagged", warehouse=tmp_path / "stepwise", as_of=AS_OF)
    run(
        "run-offline",
        input=raw,
        warehouse=tmp_path / "at_once",
        output=tmp_path / "results",
        as_of=AS_OF,
    )
    stepwise, single_run = (
        Warehouse.open(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    assert_same_rows(as_dicts(stepwise.contents()), as_dicts(single_run.contents()))
    assert_same_rows(
        as_dicts(stepwise.quarantine.drop("load_seq")),
        as_dicts(single_run.quarantine.drop("load_seq")),
    )


def test_query_and_sql_commands_run_against_warehouse(spark, run, awkward, tmp_path):
    warehouse = tmp_path / "warehouse"
    output = tmp_path / "result"
    run("create", extract=awkward, warehouse=warehouse)
    run("query", "cause_keywords", warehouse=warehouse, output=output)
    assert_same_rows(
        as_dicts(spark.read.parquet(str(output))), run_sql(CAUSE_KEYWORDS, awkward)
    )
    run(
        "sql",
        "SELECT count(*) AS n FROM v_feedback_enriched",
        warehouse=warehouse,
        output=output,
    )
    expected = run_sql(
        "SELECT count(*) AS n FROM feedback JOIN feedback_tags USING (review_id)",
        awkward,
    )
    assert as_dicts(spark.read.parquet(str(output))) == expected


def test_outage_fails_run_and_backlog_retries_each_item_once(spark, run, tmp_path):
    feed(
        spark, [{}, {"raw_text": "slow"}, {"raw_text": "No rule matches this."}]
    ).write.parquet(str(tmp_path / "feed"))
    location = str(tmp_path / "warehouse")
    recorder = RecordingClientFactory(tmp_path)
    model_options = {
        "client": "tests.test_commands:service_down",
        "call_log": tmp_path / "log",
        "pause": 0,
    }
    with pytest.raises(SystemExit, match="No call to the model succeeded"):
        run(
            "run",
            input=tmp_path / "feed",
            warehouse=location,
            output=tmp_path / "results",
            as_of=AS_OF,
            **model_options,
        )
    assert {cause for _, cause in read_root_causes(spark, location)} == {"other"}

    for _ in range(2):
        tag.tag_backlog(spark, location, recorder.tagger(spark), AS_OF)
        assert recorder.sent_ids == ["FB-00000", "FB-00001", "FB-00002"]
    assert [cause for _, cause in sorted(read_root_causes(spark, location))] == [
        "billing",
        "performance",
        "other",
    ]
    tag.tag_backlog(spark, location, recorder.tagger(spark), AS_OF + timedelta(days=1))
    assert recorder.sent_ids[3:] == ["FB-00002"]


def test_watch_loads_feed_into_warehouse(spark, run, empty, tmp_path):
    feed(
        spark, [{"review_id": "A"}, {"review_id": "A", "raw_text": "slow"}]
    ).write.parquet(str(tmp_path / "feed/1"))
    model_options = {
        "keyword_rules": f"{empty}/keyword_rules.parquet",
        "call_log": tmp_path / "log",
    }
    run(
        "watch",
        feed=tmp_path / "feed",
        warehouse=tmp_path / "warehouse",
        state=tmp_path / "state",
        **model_options,
    )
    assert read_root_causes(spark, tmp_path / "warehouse") == [("A", "performance")]


def test_tag_preserves_csv_columns_and_load_keeps_last_duplicate(
    spark, run, empty, tmp_path
):
    header = "raw_text,review_id,created_at,source,product,user.locale,_true_urgency"
    (tmp_path / "feed.csv").write_text(
        f"{header}\nrefund,A,{AS_OF},s,p,en,low\nslow,A,{AS_OF},s,p,de,\n"
    )
    model_options = {
        "keyword_rules": f"{empty}/keyword_rules.parquet",
        "call_log": tmp_path / "log",
    }
    run("tag", input=tmp_path / "feed.csv", output=tmp_path / "tagged", **model_options)
    written = [
        (row["user.locale"], row["_true_urgency"], row["root_cause"])
        for row in read_records(tmp_path / "tagged")
    ]
    assert written == [("en", "low", "billing"), ("de", "", "performance")]

    run("load", input=tmp_path / "tagged", warehouse=tmp_path / "warehouse")
    assert read_root_causes(spark, tmp_path / "warehouse") == [("A", "performance")]


def test_run_tags_ingested_exports_with_custom_client(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, texts in {
        "monday.csv": ["tax", "tax"],
        "tuesday.csv": ["refund", "slow"],
    }.items():
        lines = [
            ",".join(FEEDBACK_COLUMNS),
            *(f"A,{AS_OF},s,p,{text}" for text in texts),
        ]
        (tmp_path / "landing" / name).write_text("\n".join(lines))
        run("ingest", landing=tmp_path / "landing", location=tmp_path / "ingested")
    model_options = {
        "client": "tests.recording:KEYWORDS.client",
        "call_log": tmp_path / "log",
        "pause": 0,
    }
    run(
        "run",
        input=tmp_path / "ingested" / "accepted",
        warehouse=tmp_path / "warehouse",
        output=tmp_path / "results",
        **model_options,
    )
    assert read_root_causes(spark, tmp_path / "warehouse") == [("A", "performance")]


def test_tags_backlog_of_warehouse_created_from_extract(spark, run, awkward, tmp_path):
    location = tmp_path / "warehouse"
    run("create", extract=awkward, warehouse=location)
    run(
        "tag-backlog",
        warehouse=location,
        keyword_rules=f"{awkward}/keyword_rules.parquet",
        call_log=tmp_path / "log",
    )
    warehouse = Warehouse.open(spark, str(location))
    assert warehouse.enriched.count() == warehouse.feedback.count() > 0


def test_query_respects_as_of_and_rejects_unknown_name(spark, run, sample, tmp_path):
    run(
        "query",
        "analytics.recent_window",
        extract=sample,
        output=tmp_path / "recent",
        as_of="2025-05-10 09:00:00",
    )
    earliest = min(
        as_tuples(spark.read.parquet(str(tmp_path / "recent")), "created_at")
    )[0]
    assert datetime(2025, 5, 8, 9) <= earliest < datetime(2025, 5, 8, 12)
    with pytest.raises(SystemExit):
        run(
            "query",
            "analytics.no_such_thing",
            extract=sample,
            output=tmp_path / "recent",
        )


def test_scheduled_run_is_idempotent_and_tags_only_latest_valid_versions(
    spark, tmp_path
):
    df = feed(
        spark,
        [
            {"review_id": "A"},
            {"review_id": "A", "raw_text": "slow"},
            {"review_id": "A", "source": None},
        ],
    )
    recorder = RecordingClientFactory(tmp_path)
    paths = (str(tmp_path / "warehouse"), str(tmp_path / "results"))
    for _ in range(2):
        scorecard_df = end_to_end.run_with_model(
            spark, df, *paths, PERIODS, recorder.tagger(spark)
        )
        assert as_tuples(scorecard_df, "root_cause", "total", "pain_score") == [
            ("performance", 1, 2)
        ]
    assert [call["texts"] for call in recorder.calls] == [["slow"]]
    assert as_tuples(spark.read.parquet(f"{paths[1]}/quarantine"), "reason") == [
        ("null_source",)
    ]


def test_tag_backlog_sends_only_backlog_items_and_does_not_rewrite_feedback(
    spark, tmp_path
):
    feedback_df, tags_df = stored(
        spark,
        [
            {"review_id": "fine"},
            {"review_id": "defaulted", **FALLBACK_TAG},
            {"review_id": "new"},
        ],
    )
    location = str(tmp_path / "warehouse")
    recorder = RecordingClientFactory(tmp_path)
    before = Warehouse.create(
        spark, location, (feedback_df, tags_df.filter("review_id <> 'new'"))
    )
    tag.tag_backlog(spark, location, recorder.tagger(spark), AS_OF)
    after = Warehouse.open(spark, location)
    assert recorder.sent_ids == ["defaulted", "new"]
    assert after.feedback.inputFiles() == before.feedback.inputFiles()
    assert as_tuples(after.tagged_items, "root_cause") == [("billing",)] * 3

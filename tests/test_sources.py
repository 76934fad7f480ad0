"""Test CSV ingestion, CSV export and synthetic feedback generation. The malformed CSV inputs are synthetic."""

import csv
import gzip
import math
from collections import Counter
from datetime import timedelta

import pytest

from gripewatch.detection.spikes import flagged_causes
from gripewatch.operators.small_tables import small_table
from gripewatch.plans.load import export_feedback
from gripewatch.plans.tag import tag_from_labels
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import run_together, temporary_settings
from gripewatch.schemas import BURST_TEMPLATES, FEEDBACK_COLUMNS
from gripewatch.sources import csv_records as record_reader
from gripewatch.sources import queries, synthetic
from gripewatch.sources.feed import read_feed
from gripewatch.sources.landing import LandingIngest
from tests.awkward import TEXTS
from tests.brute_force import parse_csv_records
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.rows import AS_OF, PERIODS, SETTINGS, enriched, make_series_records, stored

HEADER = ",".join(FEEDBACK_COLUMNS)


@pytest.fixture
def templates(spark):
    return small_table(spark, SETTINGS["burst_templates"], BURST_TEMPLATES)


def file_split_conf(n_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def read_valid_records(extract_dir):
    feed_files = run_sql("FROM feed_files", extract_dir)
    return [
        record
        for file in feed_files
        for record in parse_csv_records(file["file_name"], file["csv_text"])[0]
    ]


def test_ingest_matches_python_csv_reader(spark, extract):
    assert_same_rows(
        as_dicts(queries.ingest_feed_files(spark, extract)), read_valid_records(extract)
    )


def test_selected_files_are_joined_once_per_task(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(f"n\n{i}\n")
    selected_files_df = materialize(
        record_reader.list_files(spark, str(tmp_path)).filter("file_name <> '1.csv'")
    )
    monkeypatch.setattr(record_reader, "materialize", explain_and_materialize)
    records_df = record_reader.read_records(str(tmp_path), selected_files_df).rows
    assert sorted(as_tuples(records_df, "row_no", "record")) == [
        (0, "n"),
        (1, "0"),
        (2, "n"),
        (3, "2"),
    ]
    per_task_plan, per_file_group_plan = capsys.readouterr().out.split("Coalesce")
    assert "Join" in per_task_plan and "Join" not in per_file_group_plan


def test_large_file_records_are_independent_of_split_boundaries(
    spark, awkward, tmp_path
):
    landing_dir = tmp_path / "landing"
    ingest = LandingIngest(spark, str(tmp_path / "tables"))
    expected = []
    landing_dir.mkdir()
    for i, file in enumerate(run_sql("FROM feed_files", awkward), start=10):
        (landing_dir / f"{i}.csv").write_bytes(file["csv_text"].encode())
        expected += parse_csv_records(f"{i}.csv", file["csv_text"])[0]
    with temporary_settings(spark, file_split_conf(150)):
        ingest.run(str(landing_dir), large_file_bytes=44)
    assert_same_rows(
        as_dicts(ingest.accepted.read().orderBy("feed_seq").drop("feed_seq")),
        expected,
        ordered=True,
    )


def test_ingest_quarantines_invalid_records_and_reads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    ingest = LandingIngest(spark, str(tmp_path / "tables"))
    landing_dir.mkdir()
    lines = [
        HEADER,
        f'a,{AS_OF},s,p,5" disk',
        f"b,{AS_OF},s,p",
        "c,soon,s,p,t",
        f"d,{AS_OF},s,p,",
        f'e,{AS_OF},s,p,"open',
        "end",
    ]
    (landing_dir / "one.csv").write_text("\n".join(lines))
    ingest.run(str(landing_dir))
    (landing_dir / "two 100%+.csv").write_text("review_id\nf\n")
    assert [ingest.run(str(landing_dir)) for _ in range(2)] == [1, 0]

    assert sorted(as_tuples(ingest.accepted.read(), "review_id", "raw_text")) == [
        ("a", '5" disk'),
        ("d", ""),
    ]
    assert sorted(as_tuples(ingest.quarantine.read())) == [
        ("one.csv", lines[2], "field_count"),
        ("one.csv", lines[3], "bad_created_at"),
        ("one.csv", lines[5], "broken_quoting"),
        ("one.csv", lines[6], "broken_quoting"),
        ("two 100%+.csv", "f", "missing_column"),
    ]


def test_ingest_failure_before_marking_files_processed_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(*args):
        run_together(*args)
        raise OSError("stopped")

    landing_dir = tmp_path / "landing"
    ingest = LandingIngest(spark, str(tmp_path / "tables"))
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_text(f"{HEADER}\nb,{AS_OF},s,p,t")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("gripewatch.sources.landing.run_together", write_then_fail)
        ingest.run(str(landing_dir))
    (landing_dir / "a.csv").write_text(f"{HEADER}\na,{AS_OF},s,p,t")
    assert ingest.run(str(landing_dir)) == 2
    assert sorted(as_tuples(ingest.accepted.read(), "review_id")) == [("a",), ("b",)]


@pytest.mark.parametrize(
    ("name", "large_file_bytes"),
    [("f.csv", 1 << 20), ("f.csv", 10), ("f.csv.gz", 1 << 20)],
)
def test_multiline_record_and_unclosed_quote_parse_the_same_at_any_file_size(
    spark, tmp_path, name, large_file_bytes
):
    lines = [f"line {i}" for i in range(60)]
    malformed = [f'c,{AS_OF},s,p,"never closed', *lines]
    content = "\n".join(
        [
            HEADER,
            f'a,{AS_OF},s,p,"',
            *lines,
            '"',
            "",
            f"b,{AS_OF},s,p,t",
            *malformed,
            "",
            "",
        ]
    ).encode()
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    ingest = LandingIngest(spark, str(tmp_path / "tables"))
    with temporary_settings(spark, file_split_conf(64)):
        ingest.run(str(tmp_path / "landing"), large_file_bytes)
    accepted = as_tuples(ingest.accepted.read(), "feed_seq", "raw_text")
    assert sorted(accepted) == [(1, "\n".join(["", *lines, ""])), (2, "t")]
    rejected = as_tuples(ingest.quarantine.read(), "record", "reason")
    assert sorted(rejected) == [(line, "broken_quoting") for line in sorted(malformed)]


def test_feed_seq_continues_across_files_and_runs(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    ingest = LandingIngest(spark, str(tmp_path / "tables"))
    landing_dir.mkdir()
    for batch in ("bc", "a"):
        for name in batch:
            (landing_dir / f"{name}.csv").write_text(
                f"{HEADER}\n{name}1,{AS_OF},s,p,t\n{name}2,{AS_OF},s,p,t"
            )
        ingest.run(str(landing_dir))
    feed_seq_by_id = dict(as_tuples(ingest.accepted.read(), "review_id", "feed_seq"))
    assert feed_seq_by_id == {"b1": 1, "b2": 2, "c1": 4, "c2": 5, "a1": 7, "a2": 8}


def test_read_feed_rejects_unquoted_comma_instead_of_truncating(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        f"{HEADER}\na,{AS_OF},s,p,Hello, I was charged twice\n"
    )
    with pytest.raises(ValueError, match="feed.csv has more fields"):
        read_feed(spark, str(tmp_path))


def test_read_feed_maps_columns_by_name_and_numbers_rows_by_position(spark, tmp_path):
    header = "\ufeffraw_text,_true_urgency,product,source,created_at,review_id,seen.by"
    (tmp_path / "feed.csv").write_bytes(
        f'{header}\r\n"two\r\nlines",high,p,s,then,b,x\r\n\r\n,,p,s,,a\r\n'.encode()
    )
    feed_df = read_feed(spark, str(tmp_path / "feed.csv"))
    columns = ("feed_seq", "review_id", "raw_text", "true_urgency", "`seen.by`")
    assert sorted(as_tuples(feed_df, *columns)) == [
        (1, "b", "two\r\nlines", "high", "x"),
        (2, "a", "", "", None),
    ]


def test_read_feed_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("review_id,created_at,source\n")
    with pytest.raises(ValueError, match="lacks product, raw_text"):
        read_feed(spark, str(tmp_path))


def test_read_feed_rejects_unclosed_quote_spanning_records(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        f'{HEADER},note\na,{AS_OF},s,p,t,"open\nb,{AS_OF},s,p,t,\n'
    )
    with pytest.raises(ValueError, match="feed.csv is never closed"):
        read_feed(spark, str(tmp_path))


def test_tagging_header_only_feed_writes_no_rows(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        f"{HEADER},_true_sentiment,_true_root_cause,_true_urgency\n"
    )
    assert (
        tag_from_labels(
            spark, str(tmp_path / "feed.csv"), str(tmp_path / "tagged")
        ).n_written
        == 0
    )


def test_export_writes_standard_csv_in_time_order_and_overwrites_previous_output(
    spark, tmp_path
):
    output_dir = tmp_path / "export"
    export_feedback(stored(spark, [{}] * 50)[0], str(output_dir))
    feedback_df, _ = stored(
        spark,
        [
            {"raw_text": text, "created_at": AS_OF - timedelta(hours=i)}
            for i, text in enumerate(TEXTS)
        ],
    )
    assert export_feedback(feedback_df, str(output_dir)) == len(TEXTS)
    texts = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(FEEDBACK_COLUMNS)
        texts += [record[-1] for record in records]
    assert texts == TEXTS[::-1]


def test_inject_spike_adds_twenty_percent_uniformly_sampled_rows_with_sequential_ids(
    spark, extract
):
    rows = as_dicts(queries.inject_spike(spark, extract))
    original = run_sql(
        "SELECT * EXCLUDE (summary, tagged_at), false AS injected FROM feedback JOIN feedback_tags USING (review_id)",
        extract,
    )
    assert_same_rows([row for row in rows if not row["injected"]], original)

    (stats,) = run_sql(
        r"""SELECT (SELECT product FROM feedback GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS product,
                   coalesce(max(try_cast(regexp_extract(review_id, '^FB-(\d{5,})$', 1) AS HUGEINT)), -1) AS last_id
            FROM feedback""",
        extract,
    )
    injected = [row for row in rows if row["injected"]]
    assert {row["review_id"] for row in injected} == {
        f"FB-{stats['last_id'] + 1 + i:05d}" for i in range(len(original) // 5)
    }
    assert len(injected) == len(original) // 5 and all(
        row["product"] == stats["product"] for row in injected
    )

    billing_templates = run_sql(
        "FROM burst_templates WHERE root_cause = 'billing'", extract
    )
    texts = [
        template["template_text"].replace("{product}", stats["product"] or "")
        for template in billing_templates
    ]
    day_counts = Counter(min((AS_OF - row["created_at"]).days, 2) for row in injected)
    for counts, outcomes in (
        (Counter(row["raw_text"] for row in injected), texts),
        (day_counts, [0, 1, 2]),
    ):
        expected = len(injected) / len(outcomes)
        assert set(counts) <= set(outcomes)
        assert all(
            abs(counts[outcome] - expected) <= 5 * math.sqrt(expected)
            for outcome in outcomes
        )


def test_injected_spike_triggers_detector(spark, templates):
    baseline_df = enriched(spark, make_series_records([5, 7] * 15, 12))
    spiked_df = synthetic.inject_spike(baseline_df, baseline_df, templates, AS_OF)
    assert flagged_causes(spiked_df.filter("NOT injected"), PERIODS).isEmpty()
    assert as_tuples(flagged_causes(spiked_df, PERIODS), "root_cause") == [("billing",)]


def test_synthetic_feedback_is_deterministic_per_seed_and_does_not_truncate_ids(
    spark, templates
):
    def generate_rows(seed):
        return sorted(
            as_tuples(
                synthetic.synth_feedback(
                    templates, 30, AS_OF, "Ledger", first_id=99_990, seed=seed
                )
            )
        )

    rows = generate_rows(1)
    assert rows == generate_rows(1) != generate_rows(2)
    assert {row[0] for row in rows} == {f"FB-{i}" for i in range(99_990, 100_020)}


def test_load_test_table_matches_warehouse_row_count_and_samples_from_feed(
    spark, extract
):
    rows = queries.synth_feedback(spark, extract).collect()
    assert (
        len({row.review_id for row in rows})
        == len(rows)
        == len(run_sql("SELECT review_id FROM feedback", extract))
    )
    labelled = run_sql(
        "SELECT replace(raw_text, '{product}', 'Load test'), source, true_root_cause FROM raw_feedback",
        extract,
    )
    assert {(row.raw_text, row.source, row.root_cause) for row in rows} <= {
        tuple(row.values()) for row in labelled
    }
    assert all(
        timedelta(0) <= AS_OF - row.created_at <= timedelta(days=45) for row in rows
    )

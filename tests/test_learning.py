"""Tests for trained models: holdout performance on realistic data and output validity on any data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from gripewatch.extract import Extract
from gripewatch.learning import forecast, from_hand_labels, queries
from gripewatch.learning.classifier import TextClassifier
from gripewatch.learning.topics import discover_other_topics
from gripewatch.schemas import HAND_LABEL_COLUMNS, LABEL_COLUMNS
from gripewatch.sources.sql import LATEST_FEED
from gripewatch.taxonomy import FALLBACK_TAG, STANDARD_TAXONOMY
from tests.compare import as_tuples, run_sql
from tests.rows import enriched, jaccard, extract_words

CAUSES = STANDARD_TAXONOMY.values("root_cause")


def read_latest_feed_items(path):
    return {
        row["review_id"]: row
        for row in run_sql(f"WITH {LATEST_FEED} FROM latest", path)
    }


def held_out_ids(path):
    return sorted(
        review_id
        for review_id in read_latest_feed_items(path)
        if review_id.endswith(("0", "5"))
    )


def read_stored_items(path):
    return {
        row["review_id"]: row
        for row in run_sql(
            "FROM feedback LEFT JOIN feedback_tags USING (review_id)", path
        )
    }


def is_taught(item):
    return item["root_cause"] in CAUSES and item["summary"] != FALLBACK_TAG["summary"]


def test_label_without_training_examples_does_not_shift_label_indices(spark, tmp_path):
    train_df = enriched(
        spark,
        [
            {"raw_text": "slow", "root_cause": "performance"},
            {"raw_text": "ugly", "root_cause": "ui_ux"},
        ]
        * 9,
    )
    classifier = TextClassifier.train(train_df, "root_cause", CAUSES).save(
        str(tmp_path / "model")
    )
    for row in classifier.predict(train_df).collect():
        assert row.prediction == row.root_cause
        assert (
            row.ranking[0].label == row.prediction
            and sorted(entry.label for entry in row.ranking) == CAUSES
        )
        assert sum(
            math.exp(entry.log_odds) * row.confidence for entry in row.ranking
        ) == pytest.approx(1)


def test_local_tagger_reports_correct_holdout_accuracy(spark, sample, tmp_path):
    result = from_hand_labels.train_local_tagger(
        Extract(spark, sample).table("raw_feedback"), STANDARD_TAXONOMY, str(tmp_path)
    )
    items = read_latest_feed_items(sample)
    scored = [
        row
        for row in result.predictions.collect()
        if all(
            items[row.review_id][truth_col] in STANDARD_TAXONOMY.values(label)
            for label, truth_col in HAND_LABEL_COLUMNS.items()
        )
    ]
    reported = {
        label: (n, accuracy) for label, n, accuracy in result.accuracy.collect()
    }
    for label, truth_col in HAND_LABEL_COLUMNS.items():
        accuracy = mean(row[label] == items[row.review_id][truth_col] for row in scored)
        assert accuracy > 0.82 and reported[label] == (
            len(scored),
            pytest.approx(accuracy),
        )


def test_local_tagger_predicts_valid_labels_for_every_holdout_id(spark, extract):
    rows = queries.train_local_tagger(spark, extract).collect()
    assert sorted(row.review_id for row in rows) == held_out_ids(extract)
    assert all(
        row[label] in STANDARD_TAXONOMY.values(label)
        for row in rows
        for label in LABEL_COLUMNS
    )


def test_routes_least_confident_30_percent_to_model(spark, extract):
    rows = sorted(
        queries.route_by_confidence(spark, extract).collect(),
        key=lambda row: (row.confidence, row.review_id),
    )
    assert sorted(row.review_id for row in rows) == held_out_ids(extract)
    n_low_confidence = 3 * len(rows) // 10
    assert [row.route for row in rows] == ["model"] * n_low_confidence + ["local"] * (
        len(rows) - n_low_confidence
    )
    assert all(0 <= row.confidence <= 1 and row.root_cause in CAUSES for row in rows)


def test_local_route_is_accurate_without_holdout_label_leakage(spark, sample):
    feed_df = Extract(spark, sample).table("raw_feedback")
    items = read_latest_feed_items(sample)
    routing = from_hand_labels.route_by_confidence(feed_df, STANDARD_TAXONOMY)
    rows = routing.routes.collect()
    correct_by_route = defaultdict(list)
    for row in rows:
        if (true_cause := items[row.review_id]["true_root_cause"]) in CAUSES:
            correct_by_route[row.route].append(row.root_cause == true_cause)
    assert mean(correct_by_route["local"]) > max(
        0.92, mean(correct_by_route["model"]) + 0.1
    )
    assert sorted(as_tuples(routing.queue, "review_id")) == sorted(
        (row.review_id,) for row in rows if row.route == "model"
    )

    corrupted = when(col("review_id").rlike("[05]$"), "other").otherwise(
        col("true_root_cause")
    )
    rerun = from_hand_labels.route_by_confidence(
        feed_df.withColumn("true_root_cause", corrupted), STANDARD_TAXONOMY
    )
    assert sorted(rerun.routes.collect()) == sorted(rows)


def test_distillation_covers_untagged_and_holdout_items_with_one_prediction_per_text(
    spark, extract, sample
):
    items = read_stored_items(extract)
    rows = queries.distill_stored_tags(spark, extract).collect()
    roles = {
        review_id: "untagged"
        for review_id, item in items.items()
        if item["root_cause"] is None
    }
    roles |= {
        review_id: "holdout"
        for review_id, item in items.items()
        if is_taught(item) and review_id.endswith("0")
    }
    assert sorted((row.review_id, row.role) for row in rows) == sorted(roles.items())
    assert all(0 <= row.confidence <= 1 and row.root_cause in CAUSES for row in rows)
    predictions = {
        (items[row.review_id]["raw_text"], row.root_cause, row.confidence)
        for row in rows
    }
    assert len(predictions) == len({text for text, _, _ in predictions})
    if extract == sample:
        holdout = [row for row in rows if row.role == "holdout"]
        assert (
            mean(
                row.root_cause == items[row.review_id]["root_cause"] for row in holdout
            )
            > 0.78
        )


def test_flags_5_percent_of_valid_tags_as_suspect(spark, extract):
    items = read_stored_items(extract)
    rows = queries.suspect_tags(spark, extract).collect()
    assert (
        len({row.review_id for row in rows})
        == len(rows)
        == sum(map(is_taught, items.values())) // 20
    )
    for row in rows:
        assert is_taught(items[row.review_id]) and 0 <= row.suspicion <= 1
        assert (
            items[row.review_id]["root_cause"]
            == row.stored_cause
            != row.suggested_cause
        )
        assert row.suggested_cause in CAUSES


def test_suspect_tags_have_much_higher_error_rate_against_hand_labels(
    spark, large_sample
):
    items = read_stored_items(large_sample)
    labelled = read_latest_feed_items(large_sample)
    errors = {
        review_id: items[review_id]["root_cause"] != row["true_root_cause"]
        for review_id, row in labelled.items()
        if review_id in items
        and is_taught(items[review_id])
        and row["true_root_cause"] in CAUSES
    }
    suspect_errors = [
        errors[row.review_id]
        for row in queries.suspect_tags(spark, large_sample).collect()
        if row.review_id in errors
    ]
    assert len(suspect_errors) >= 50 and mean(suspect_errors) > 6 * mean(
        errors.values()
    )


def test_topics_are_coherent_and_use_keywords_from_member_texts(spark, extract, sample):
    word_sets = {
        review_id: frozenset(extract_words(item["raw_text"]))
        for review_id, item in read_stored_items(extract).items()
        if item["root_cause"] == "other"
        and is_taught(item)
        and extract_words(item["raw_text"])
    }
    rows = queries.discover_other_topics(spark, extract).collect()
    topics = defaultdict(list)
    assert sorted(row.review_id for row in rows) == sorted(word_sets)
    assert len({(word_sets[row.review_id], row.topic) for row in rows}) == len(
        set(word_sets.values())
    )
    for row in rows:
        topics[row.topic, tuple(row.topic_words)].append(word_sets[row.review_id])
    assert len(topics) == len({topic for topic, _ in topics if 0 <= topic < 8})
    for (_, keywords), members in topics.items():
        assert 1 <= len(set(keywords)) == len(keywords) <= 5 and set(
            keywords
        ) <= frozenset().union(*members)
    if extract == sample:
        intra_topic_similarity = mean(
            jaccard(*pair)
            for members in topics.values()
            for pair in combinations(members, 2)
        )
        assert intra_topic_similarity > 2.3 * mean(
            jaccard(*pair) for pair in combinations(word_sets.values(), 2)
        )
        assert max(map(len, topics.values())) < 0.5 * len(rows)


@pytest.mark.parametrize("texts", [["same words"], ["jobs", "legal", "events"]])
def test_topic_count_is_capped_by_distinct_text_count(spark, texts):
    df = enriched(
        spark, [{"raw_text": text, "root_cause": "other"} for text in texts * 9]
    )
    assert discover_other_topics(df).select("topic").distinct().count() == len(texts)


def test_forecast_covers_every_cause_and_day_with_valid_prediction_interval(
    spark, extract
):
    rows = queries.forecast_cause_volume(spark, extract).collect()
    assert sorted((row.root_cause, row.day) for row in rows) == [
        (cause, date(2025, 5, day)) for cause in CAUSES for day in range(11, 18)
    ]
    assert all(0 <= row.low <= row.forecast <= row.high for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample):
    counts = defaultdict(int)
    for item in read_stored_items(large_sample).values():
        counts[item["root_cause"], item["created_at"].date()] += 1
    rows = queries.forecast_cause_volume(spark, large_sample).collect()
    assert all(row.actual == counts[row.root_cause, row.day] for row in rows)
    naive_error = sum(
        abs(row.actual - counts[row.root_cause, row.day - timedelta(days=7)])
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < naive_error
    assert mean(row.low <= row.actual <= row.high for row in rows) >= 0.8


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start = datetime(2025, 5, 12)
    weekly_pattern = [10, 10, 10, 10, 10, 4, 4]
    counts = {day: weekly_pattern[day % 7] for day in range(-70, 0)} | {
        -6: 90,
        -5: 70,
        1: 500,
    }
    df = enriched(
        spark,
        [
            {"created_at": start + timedelta(days=day)}
            for day, n in counts.items()
            for _ in range(n)
        ],
    )
    result_df = forecast.forecast_cause_volume(
        df, STANDARD_TAXONOMY, start.date()
    ).filter("root_cause = 'billing'")
    assert [
        value for (value,) in as_tuples(result_df.orderBy("day"), "forecast")
    ] == pytest.approx(weekly_pattern)


def test_forecast_uses_older_history_but_ignores_outlier_dates(spark):
    start = datetime(2025, 5, 12)
    counts = {
        day: 20 + day * 37 % 11 + (day < -60) * (day % 7) * 5 for day in range(-120, 0)
    }

    def run_forecast(day_offsets):
        timestamps = [
            start + timedelta(days=day)
            for day in day_offsets
            for _ in range(counts.get(day, 1))
        ]
        df = enriched(spark, [{"created_at": ts} for ts in timestamps])
        result_df = forecast.forecast_cause_volume(
            df, STANDARD_TAXONOMY, start.date()
        ).filter("root_cause = 'billing'")
        return as_tuples(result_df.orderBy("day"), "forecast", "high")

    assert (
        run_forecast(range(-60, 0))
        != run_forecast(counts)
        == run_forecast([*counts, -20_000])
    )

"""Tests for toxicity and quality scoring, evaluated on held-out labels. The small corpora are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gripewatch.llm import importance, queries, toxicity
from tests.llm.corpus import collect_by_doc_id, read_column_by_id, table


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on documents labelled toxic when a sentence contains a word starting with "grumb"."""
    rng = random.Random(8)
    texts = {}
    for doc_id in range(300):
        sentences = [
            " ".join(f"w{rng.randrange(200)}" for _ in range(8))
            for _ in range(rng.randint(2, 9))
        ]
        if doc_id % 5 == 0:
            sentences[
                rng.randrange(len(sentences))
            ] += f" grumb{rng.choice('aeiou')}{rng.randrange(99)}"
        texts[doc_id] = ". ".join(sentences)
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in texts),
        (None, 1),
        (1, None),
        (5, 0),
    ]
    return toxicity.train(
        table(spark, texts.items()),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        250,
    )


def test_learns_to_locate_toxic_sentences_from_document_labels(spark, model):
    texts = {
        1: "W1 w2. W3 GRUMBY w4!\nW5 w6?",
        2: "w1 w2. " * 50,
        3: None,
        4: "w7 w8. " * 20_000 + "grumbs",
    }
    scored = collect_by_doc_id(
        toxicity.score_toxicity(table(spark, texts.items()), model),
        "predicted",
        "offending_sentences",
    )
    actual = {
        doc_id: (flag, [(i, sentence) for i, _, sentence in hits])
        for doc_id, (flag, hits) in scored.items()
    }
    assert actual == {
        1: (1, [(1, "W3 GRUMBY w4!")]),
        2: (0, []),
        3: (0, []),
        4: (1, [(20_000, "grumbs")]),
    }


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = {
        1: "w1 grumby.",
        2: "w2 w3.",
        3: "w1 grumby. w2 w3. w1 grumby.",
        4: "",
        5: "Fine. " * 200_000,
    }
    scored = collect_by_doc_id(
        toxicity.score_toxicity(table(spark, texts.items()), model), "score"
    )
    non_toxic_probs = {
        doc_id: (1 - score) / (1 - scored[4][0]) for doc_id, (score,) in scored.items()
    }
    assert non_toxic_probs[3] == pytest.approx(
        non_toxic_probs[1] ** 2 * non_toxic_probs[2]
    )
    assert scored[5] == scored[4] < (0.01,)


def test_predicts_non_toxic_when_trained_without_positive_examples(spark):
    docs_df = table(spark, [(1, "One. Two. " * 5000)])
    negative_only_model = toxicity.train(
        docs_df, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    )
    assert collect_by_doc_id(
        toxicity.score_toxicity(docs_df, negative_only_model), "score", "predicted"
    ) == {1: (0, 0)}


def test_learns_rare_toxic_words_among_many_frequent_neutral_words(spark):
    # Both the toxic and neutral words are synthetic. The neutral words and their stems yield over 100,000 features.
    rng = random.Random(8)
    neutral_text = " ".join(rng.randbytes(5).hex() for _ in range(22_000))
    texts = ["zib"] * 7 + [f"{neutral_text}. Gru"] * 8 + [neutral_text] * 24
    labels_df = spark.createDataFrame(
        [(n, int(n < 15)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    trained_model = toxicity.train(table(spark, enumerate(texts)), labels_df)
    scored_df = toxicity.score_toxicity(
        table(spark, [(1, "You zib."), (2, "You gru."), (3, neutral_text)]),
        trained_model,
    )
    assert collect_by_doc_id(scored_df, "predicted") == {1: (1,), 2: (1,), 3: (0,)}


def test_max_cues_keeps_most_informative_features(spark):
    # Both toxic words are synthetic. "gru" occurs in more toxic documents, but only "zib" never occurs in clean ones.
    texts = ["zib"] * 10 + ["gru"] * 24 + ["ok"] * 100
    labels_df = spark.createDataFrame(
        [(n, int(n < 22)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    pruned_model = toxicity.train(table(spark, enumerate(texts)), labels_df, max_cues=1)
    scored_df = toxicity.score_toxicity(
        table(spark, [(1, "zib"), (2, "gru")]), pruned_model
    )
    assert len(pruned_model.cues) == 1
    assert collect_by_doc_id(scored_df, "predicted") == {1: (1,), 2: (0,)}


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample):
    labels = read_column_by_id(large_sample, "labels", "toxic")
    scored = collect_by_doc_id(
        queries.toxicity_scores(spark, large_sample), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    outcomes = [
        (label, scored[doc_id][2])
        for doc_id, label in labels.items()
        if scored[doc_id][0]
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.9


def test_resampling_selects_held_out_high_quality_documents(spark, large_sample):
    docs_df, labels_df = (
        queries.read_table(spark, large_sample, name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter((col("quality") == 1) & (col("doc_id") % 2 == 0)),
        "doc_id",
        "left_semi",
    )
    resampled = collect_by_doc_id(
        importance.resample(
            docs_df, importance.fit_log_ratios(target_df, docs_df), 0.85
        ),
        "selected",
        "draw",
    )
    assert sorted(resampled.values(), key=lambda row: row[1]) == [
        (rank <= 8500, rank) for rank in range(1, 10_001)
    ]
    held_out = {
        doc_id: label
        for doc_id, label in read_column_by_id(
            large_sample, "labels", "quality"
        ).items()
        if doc_id % 2
    }
    low_quality_rate, high_quality_rate = (
        np.mean(
            [resampled[doc_id][0] for doc_id in held_out if held_out[doc_id] == label]
        )
        for label in (0, 1)
    )
    assert high_quality_rate > 0.97
    assert low_quality_rate < 0.03


def test_resampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    docs_df = table(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(40_000)])
    log_ratios = importance.fit_log_ratios(
        docs_df.filter((col("doc_id") % 2 == 0) | (col("doc_id") % 6 == 1)), docs_df, 6
    )
    resampled = collect_by_doc_id(
        importance.resample(docs_df, log_ratios, 0.05), "log_weight", "selected"
    )
    assert math.exp(resampled[0][0] - resampled[1][0]) == pytest.approx(3, rel=0.05)
    assert sum(
        selected for doc_id, (_, selected) in resampled.items() if doc_id % 2
    ) == pytest.approx(500, rel=0.15)
    assert (
        collect_by_doc_id(
            importance.resample(docs_df.repartition(7), log_ratios, 0.05),
            "log_weight",
            "selected",
        )
        == resampled
    )


def test_quality_query_selection_rate_matches_positive_label_rate(spark, sample):
    labels = read_column_by_id(sample, "labels", "quality")
    selected_ids = set(
        collect_by_doc_id(queries.quality_resampling(spark, sample).filter("selected"))
    )
    assert len(selected_ids) == round(1000 * np.mean(list(labels.values())))
    assert (
        np.mean([(doc_id in selected_ids) == label for doc_id, label in labels.items()])
        > 0.95
    )

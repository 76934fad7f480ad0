"""Test text mining against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from gripewatch.detection.sql import ANOMALY_ZSCORE
from gripewatch.mining import clusters, digest, queries, shards, similar
from gripewatch.taxonomy import STANDARD_TAXONOMY
from gripewatch.warehouse.sql import ENRICHED_FEEDBACK
from tests.brute_force import wording_clusters
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.rows import (
    AS_OF,
    PERIODS,
    enriched,
    jaccard,
    make_series_records,
    make_stored_records,
    extract_words,
    write_extract,
)

VOCABULARY = [first + second for first in "abcdefgh" for second in "stuvwxyz"]


def random_items(seed, count):
    """Generate random texts with similarities above and below every threshold."""
    rng = Random(seed)
    return [
        {
            "raw_text": " ".join(rng.sample(VOCABULARY[:22], rng.randint(0, 9))),
            "created_at": AS_OF - timedelta(minutes=20 * i),
        }
        for i in range(count)
    ]


def check_matches_and_get_score_ratio(matches_df, items):
    """Assert that matches are valid, exactly scored and ranked, then return their total score over the optimal total."""
    words = {
        item["review_id"]: frozenset(extract_words(item["raw_text"])) for item in items
    }
    past_ids = defaultdict(list)
    matches = defaultdict(list)
    actual_total = 0
    optimal_total = 0
    for item in items:
        if item["created_at"] < PERIODS.recent_start:
            past_ids[item["product"]].append(item["review_id"])
    for review_id, rank, similar_id, similarity in sorted(as_tuples(matches_df)):
        assert rank == len(matches[review_id]) + 1 <= 3
        matches[review_id].append((-similarity, similar_id))
    for item in items:
        if item["created_at"] >= PERIODS.recent_start and item["urgency"] == "high":
            ranked = sorted(
                (-jaccard(words[item["review_id"]], words[past_id]), past_id)
                for past_id in past_ids[item["product"]]
            )
            candidates, actual = [
                match for match in ranked if match[0] < 0
            ], matches.pop(item["review_id"], [])
            assert actual == sorted(set(actual) & set(candidates))
            actual_total += sum(score for score, _ in actual)
            optimal_total += sum(score for score, _ in candidates[:3])
    assert not matches
    return actual_total / optimal_total if optimal_total else 1


def test_complaint_clusters_match_brute_force(spark, extract):
    items = run_sql(
        f"FROM ({ENRICHED_FEEDBACK}) WHERE sentiment = 'negative' AND created_at >= '{PERIODS.pain_start}'",
        extract,
    )
    assert_same_rows(
        as_dicts(queries.complaint_clusters(spark, extract)), wording_clusters(items)
    )


def test_clustering_is_transitive_and_independent_of_sharding(spark):
    chain = [{"raw_text": " ".join(VOCABULARY[i : i + 3])} for i in range(24, 60)]
    items = random_items(1, 300) + chain
    result_df = clusters.cluster_by_text_similarity(
        enriched(spark, items), ["product", "root_cause"], rows_per_shard=8
    )
    assert_same_rows(as_dicts(result_df), wording_clusters(make_stored_records(items)))


def test_large_clusters_with_shared_vocabulary_avoid_all_pairs_comparison(spark):
    def count_candidate_pairs(cluster_size):
        rng, nodes = Random(6), []
        for cluster in range(6):
            core_words = [
                f"c{min(cluster, other)}{max(cluster, other)}{i}"
                for other in range(6)
                for i in range(3)
            ]
            core_words = [word for word in core_words if word[1] != word[2]]
            for member in range(cluster_size):
                component = f"stray {cluster}" if member == 0 else str(cluster)
                nodes.append(
                    (
                        f"{cluster}.{member}",
                        "",
                        component,
                        core_words + rng.sample(VOCABULARY[:20], 3),
                    )
                )
        nodes_df = spark.createDataFrame(
            nodes, "node string, scope string, component string, words array<string>"
        )
        candidates_df = clusters.find_candidate_clusters(
            clusters.rare_word_postings(nodes_df, rows_per_part=100)
        )
        return candidates_df.groupBy().sum("n_members").first()[0]

    assert (
        0
        < count_candidate_pairs(800)
        <= 5 * count_candidate_pairs(200)
        <= 5 * 10 * 6 * 200
    )


def test_similar_tickets_returns_top_matches(spark, extract):
    assert (
        check_matches_and_get_score_ratio(
            queries.similar_past_tickets(spark, extract),
            run_sql(ENRICHED_FEEDBACK, extract),
        )
        == 1
    )


def test_similar_tickets_returns_top_matches_when_products_are_sharded(spark, sample):
    top_products_sql = (
        "SELECT product FROM feedback GROUP BY ALL ORDER BY count(*) DESC LIMIT 4"
    )
    items = run_sql(
        f"FROM ({ENRICHED_FEEDBACK}) WHERE product IN ({top_products_sql})", sample
    )
    matches_df = similar.similar_past_tickets(
        enriched(spark, items), PERIODS, rows_per_shard=30
    )
    assert check_matches_and_get_score_ratio(matches_df, items) == 1


def test_finds_low_similarity_matches_among_120000_items_of_one_product(
    spark, tmp_path
):
    rng = Random(1)
    past_time = AS_OF - timedelta(days=9)
    vocabulary = rng.sample(
        ["".join(letters) for letters in product(ascii_lowercase, repeat=4)], 20_000
    )
    past_words, recent_words = (
        [rng.sample(vocabulary, 12) for _ in range(count)] for count in (120_000, 300)
    )
    for i, words in enumerate(recent_words * 3):
        past_words[i][:6] = rng.sample(words, 6)
    items = [
        {"raw_text": " ".join(words), "created_at": past_time} for words in past_words
    ]
    records = make_stored_records(
        items + [{"raw_text": " ".join(words)} for words in recent_words]
    )
    matches_df = queries.similar_past_tickets(
        spark, write_extract(tmp_path, feedback=records, feedback_tags=records)
    )
    assert sorted(as_tuples(matches_df, "review_id", "similar_id")) == sorted(
        (f"FB-{120_000 + i % 300}", f"FB-{i:05d}") for i in range(900)
    )


@pytest.mark.parametrize("flag_bytes", [0, 2_000, 1 << 20])
@pytest.mark.parametrize(("n_past", "k"), [(2, 3), (400, 1), (400, 3), (400, 20)])
def test_best_matches_are_exact_for_any_flag_memory_budget(
    monkeypatch, flag_bytes, n_past, k
):
    monkeypatch.setattr(shards, "_FLAG_BYTES", flag_bytes)
    rng = Random(3)
    long_text = [f"w{i}" for i in range(600)]
    word_sets = [rng.sample(VOCABULARY[:22], rng.randint(0, 9)) for _ in range(500)]
    word_sets[::50] = [
        long_text[:size] for size in (600, 254, 255, 256, 257, 300, 512, 1, 255, 513)
    ]
    expected = []
    for row in range(n_past, len(word_sets)):
        ranked = sorted(
            (-jaccard(set(word_sets[row]), set(word_sets[other])), other)
            for other in range(n_past)
        )
        expected += [(row, other, -score) for score, other in ranked[:k] if score]
    assert (
        list(shards.WordIndex(pa.chunked_array([word_sets]), n_past).best_matches(k))
        == expected
    )


def test_candidates_exclude_products_without_recent_urgent_items(spark):
    past = [
        {"product": name, "created_at": AS_OF - timedelta(days=9)}
        for name in ("Ledger", "Calm")
        for _ in range(5)
    ]
    items_df = similar.select_candidate_items(
        enriched(spark, [*past, {}, {"product": "Calm", "urgency": "low"}]),
        PERIODS,
        k=3,
    )
    assert sorted(as_tuples(items_df, "review_id")) == [
        ("FB-00000",),
        ("FB-00001",),
        ("FB-00002",),
        ("FB-00010",),
    ]


@pytest.mark.parametrize("name", ["large_sample", "awkward", "empty"])
def test_distinct_text_estimates_are_within_five_percent(spark, request, name):
    extract_dir = request.getfixturevalue(name)
    exact_counts = run_sql(
        f"""SELECT grain, date_trunc(grain, created_at)::DATE, root_cause, count(*), count(DISTINCT raw_text)
            FROM (SELECT *, unnest(['day', 'week']) AS grain FROM ({ENRICHED_FEEDBACK})) GROUP BY ALL ORDER BY ALL""",
        extract_dir,
    )
    for actual, row in zip(
        sorted(as_tuples(queries.approx_distinct_texts(spark, extract_dir))),
        exact_counts,
        strict=True,
    ):
        *keys_and_count, n_distinct = row.values()
        assert list(actual[:4]) == keys_and_count
        assert (
            abs(actual[4] - n_distinct) <= max(2, 0.05 * n_distinct)
            and 1 <= actual[4] <= actual[3]
        )


def test_frequent_phrases_include_common_and_exclude_rare_trigrams(spark, extract):
    cause_counts, phrase_counts = Counter(), Counter()
    for item in run_sql(
        f"FROM ({ENRICHED_FEEDBACK}) WHERE sentiment = 'negative'", extract
    ):
        cause, words = item["root_cause"], extract_words(item["raw_text"])
        if cause in STANDARD_TAXONOMY.root_cause:
            cause_counts[cause] += 1
            phrase_counts.update(
                {(cause, " ".join(words[i : i + 3])) for i in range(len(words) - 2)}
            )
    actual = as_tuples(queries.approx_frequent_phrases(spark, extract))
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    assert actual_keys >= {
        key for key, n in phrase_counts.items() if n >= 0.02 * cause_counts[key[0]]
    }
    for cause, phrase, estimate, n_cause in actual:
        assert (
            n_cause == cause_counts[cause]
            and phrase_counts[cause, phrase] >= 0.01 * n_cause
        )
        assert abs(estimate - phrase_counts[cause, phrase]) <= 0.005 * n_cause


def test_digest_separates_problems_despite_shared_boilerplate(spark):
    boilerplate = "Hello dear team, we have been loyal customers for many years."
    problems = {
        "I was charged twice today.": 9,
        "I was charged twice again.": 3,
        "The invoice has no tax number.": 7,
        "Odd.": 1,
        "": 1,
    }
    items = (
        make_series_records([1, 2], 0)
        + [{"raw_text": f"{boilerplate} Thanks!", "root_cause": "feature_praise"}] * 30
    )
    items += [
        {"raw_text": f"{boilerplate} {text}\nThanks!"}
        for text, n in problems.items()
        for _ in range(n)
    ]
    digest_df = digest.incident_digest(enriched(spark, items), PERIODS, k=2)
    assert as_tuples(digest_df, "root_cause", "problem", "n_items") == [
        ("billing", "I was charged twice today.", 12),
        ("billing", "The invoice has no tax number.", 7),
        ("billing", digest.OTHER_LABEL, 2),
    ]


def test_digest_lists_both_problems_in_a_ticket_regardless_of_word_count(spark):
    filler = " ".join(
        "".join(letters) for letters in product(ascii_lowercase, repeat=2)
    )
    items = (
        make_series_records([1, 2], 0)
        + [{"raw_text": "Hello team.", "root_cause": "feature_praise"}] * 30
    )
    items += [{"raw_text": f"Hello team. Charged twice today. {filler}"}] * 9
    items += [
        {
            "raw_text": f"Hello team. Charged twice today. The invoice lacks VAT. {filler}"
        }
    ] * 4
    digest_df = digest.incident_digest(enriched(spark, items), PERIODS)
    assert as_tuples(digest_df, "problem", "n_mentions", "n_items") == [
        ("Charged twice today.", 13, 13),
        (filler, 13, 0),
        ("The invoice lacks VAT.", 4, 0),
    ]


def test_digest_totals_match_recent_counts_for_flagged_causes(spark, extract):
    totals_df = (
        queries.incident_digest(spark, extract).groupBy("root_cause").sum("n_items")
    )
    expected = run_sql(
        f"SELECT root_cause, n_last_48h FROM ({ANOMALY_ZSCORE}) WHERE flag <> 'normal'",
        extract,
    )
    assert_same_rows(as_dicts(totals_df.toDF("root_cause", "n_last_48h")), expected)

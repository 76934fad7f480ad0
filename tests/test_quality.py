"""Test the data quality jobs whose expected results cannot be expressed in SQL."""

import json
from collections import Counter, defaultdict
from random import Random

import pytest

from gripewatch.extract import Extract
from gripewatch.quality import agreement, queries, stored_tags
from gripewatch.tagging.sql import ALIGNED
from gripewatch.taxonomy import STANDARD_TAXONOMY
from tests.brute_force import weighted_vote
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.rows import TAG, calls, response, stored


def test_consensus_matches_reference_weighted_vote(spark, extract):
    votes_by_item = defaultdict(dict)
    for row in run_sql(
        f"WITH {ALIGNED} FROM aligned WHERE usable AND review_id NOTNULL ORDER BY call_id, pos",
        extract,
    ):
        votes_by_item[row["review_id"]][row["model_name"]] = row["root_cause"]
    expected, _ = weighted_vote(votes_by_item, agreement.MAX_PASSES)
    assert_same_rows(as_dicts(queries.consensus_labels(spark, extract)), expected)


@pytest.mark.parametrize("max_passes", [1, 20])
def test_consensus_with_many_disagreeing_models(spark, max_passes):
    rng = Random(5)
    votes_by_item = {
        f"item {i}": {
            model: rng.choice(["billing", "other", "ui_ux"])
            for model in rng.sample("abcdef", rng.randint(1, 6))
        }
        for i in range(25)
    }
    call_log = [
        {
            "model_name": model,
            "review_ids": [review_id],
            "response_body": response(json.dumps([{**TAG, "root_cause": cause}])),
        }
        for review_id, votes in votes_by_item.items()
        for model, cause in votes.items()
    ]
    actual = agreement.consensus_labels(
        calls(spark, call_log), STANDARD_TAXONOMY, max_passes
    )
    expected_labels, expected_weights = weighted_vote(votes_by_item, max_passes)
    assert_same_rows(as_dicts(actual.labels), expected_labels)
    assert dict(as_tuples(actual.weights)) == {
        model: float(weight) for model, weight in expected_weights.items()
    }


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, extract):
    lags = run_sql(
        """SELECT product, list_sort(list(date_diff('microsecond', created_at, tagged_at) // 1000000)) AS lags
           FROM feedback JOIN feedback_tags USING (review_id) WHERE tagged_at >= created_at GROUP BY product""",
        extract,
    )
    actual = {
        row.product: row for row in queries.approx_tagging_lag(spark, extract).collect()
    }
    assert len(actual) == len(lags)
    for product, sorted_lags in (row.values() for row in lags):
        row = actual[product]
        assert (row.n, row.max_seconds) == (len(sorted_lags), sorted_lags[-1])
        assert row.p50_seconds <= row.p90_seconds <= row.p99_seconds
        for name, q in stored_tags.LAG_QUANTILES.items():
            assert row[name] in {
                lag
                for rank, lag in enumerate(sorted_lags, 1)
                if abs(rank - q * row.n) <= 0.005 * row.n + 1
            }


def test_audit_sample_takes_up_to_twenty_unmodified_rows_per_stratum(spark, extract):
    population = run_sql(
        """SELECT review_id, root_cause, urgency, count(*) OVER (PARTITION BY root_cause, urgency) AS stratum_size,
                  stratum_size / least(stratum_size, 20) AS weight, raw_text, summary
           FROM feedback JOIN feedback_tags USING (review_id)""",
        extract,
    )
    sampled = as_dicts(queries.audit_sample(spark, extract))
    sampled_ids = {row["review_id"] for row in sampled}
    assert_same_rows(
        sampled, [row for row in population if row["review_id"] in sampled_ids]
    )
    expected_counts = {
        (row["root_cause"], row["urgency"]): min(row["stratum_size"], 20)
        for row in population
    }
    assert (
        Counter((row["root_cause"], row["urgency"]) for row in sampled)
        == expected_counts
    )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, sample):
    feedback_df, tags_df = Extract(spark, sample).stored()

    def sample_ids(df, seed):
        return set(
            as_tuples(stored_tags.audit_sample(df, tags_df, seed=seed), "review_id")
        )

    assert (
        sample_ids(feedback_df.repartition(5), 1)
        == sample_ids(feedback_df, 1)
        != sample_ids(feedback_df, 2)
    )


def test_audit_sample_is_uniform_across_id_ranges(spark):
    sampled = as_tuples(
        stored_tags.audit_sample(*stored(spark, [{}] * 4000), per_stratum=400),
        "review_id",
    )
    assert all(
        70 < n < 130
        for n in Counter(
            int(review_id[3:]) // 1000 for (review_id,) in sampled
        ).values()
    )

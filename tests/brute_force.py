"""Brute-force reference implementations for testing logic that cannot be expressed in SQL."""

import csv
import io
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction
from itertools import combinations

from gripewatch.schemas import FEEDBACK_COLUMNS
from tests.rows import Record, jaccard, extract_words


def find_connected_components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> set[frozenset[str]]:
    """Return the connected components of a graph."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def wording_clusters(items: list[Record]) -> list[Record]:
    """Cluster items within each product and root cause by all-pairs Jaccard similarity."""
    items_by_id = {item["review_id"]: item for item in items}
    words = {
        item["review_id"]: frozenset(extract_words(item["raw_text"])) for item in items
    }
    group_keys = {
        item["review_id"]: {
            "product": item["product"],
            "root_cause": item["root_cause"],
        }
        for item in items
    }
    edges = [
        (a, b)
        for a, b in combinations(items_by_id, 2)
        if group_keys[a] == group_keys[b] and jaccard(words[a], words[b]) >= 0.5
    ]
    return [
        {
            "review_id": review_id,
            **group_keys[review_id],
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "first_seen": min(
                items_by_id[member_id]["created_at"] for member_id in cluster
            ),
        }
        for cluster in find_connected_components(items_by_id, edges)
        for review_id in cluster
    ]


def weighted_vote(
    votes_by_item: dict[str, dict[str, str]], max_iterations: int
) -> tuple[list[Record], dict[str, Fraction]]:
    """Return each item's consensus root cause and each model's weight, using iterative weighted voting."""
    weights = {
        model: Fraction(1) for votes in votes_by_item.values() for model in votes
    }

    def sum_vote_weights(votes: dict[str, str], cause: str) -> Fraction:
        return sum(weights[model] for model in votes if votes[model] == cause)

    causes: dict[str, str] = {}
    for _ in range(max_iterations):
        previous_causes = causes
        causes = {
            item: min(
                (-sum_vote_weights(votes, cause), cause) for cause in votes.values()
            )[1]
            for item, votes in votes_by_item.items()
        }
        outcomes = Counter(
            (model, votes[model] == causes[item])
            for item, votes in votes_by_item.items()
            if len(votes) > 1
            for model in votes
        )
        for model in weights:
            weights[model] = Fraction(
                outcomes[model, True] + 1,
                outcomes[model, True] + outcomes[model, False] + 2,
            )
        if causes == previous_causes:
            break
    labels = [
        {
            "review_id": item,
            "root_cause": causes[item],
            "n_votes": len(votes),
            "support": float(
                sum_vote_weights(votes, causes[item]) / sum(map(weights.get, votes))
            ),
        }
        for item, votes in votes_by_item.items()
    ]
    return labels, weights


def parse_csv_records(file_name: str, text: str) -> tuple[list[Record], int]:
    """Parse a CSV export with Python's `csv` module and return the valid records and the number of invalid ones."""
    records = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]
    valid_records = []
    for record in records[1:]:
        fields = dict(zip(records[0], record))
        if (
            len(record) == len(records[0])
            and fields.keys() >= set(FEEDBACK_COLUMNS)
            and _parse_timestamp(fields["created_at"])
        ):
            columns = {name: fields[name] for name in FEEDBACK_COLUMNS}
            valid_records.append(
                {
                    "file_name": file_name,
                    **columns,
                    "created_at": _parse_timestamp(fields["created_at"]),
                }
            )
    return valid_records, len(records[1:]) - len(valid_records)


def _parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None

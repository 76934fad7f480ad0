"""Simple single-machine reference implementations of the deduplication rules."""

import re
from collections.abc import Hashable, Sequence

import xxhash

from tests.llm.corpus import Texts


def find_duplicate_positions(
    sequences: dict[int, Sequence[Hashable]], window_size: int, *, within_document: bool
) -> dict[int, set[int]]:
    """Return each sequence's positions that are covered by a duplicate of an earlier sliding window."""
    seen, duplicate_positions = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        duplicate_positions[doc_id] = set()
        windows = [
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_positions[doc_id].update(range(start, start + window_size))
            if within_document:
                seen.add(window)
        seen.update(windows)
    return duplicate_positions


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_contamination(
    docs: Texts, items: Sequence[tuple[int | None, str | None]], ngram_size: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched item ids and contamination flag."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for start in range(
            max(len(tokenize(text)) - ngram_size + 1, 1) if tokenize(text) else 0
        ):
            item_ids_by_ngram.setdefault(
                tokenize(text)[start : start + ngram_size], set()
            ).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in docs.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids),
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )
    return results


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_min_ids(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking fingerprints by Hamming distance."""
    min_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in min_ids else [root]
        min_ids.setdefault(root, root)
        for node in queue:
            for candidate, bits in fingerprints.items():
                if (
                    candidate not in min_ids
                    and (bits ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    min_ids[candidate] = root
                    queue.append(candidate)
    return min_ids

"""Batch tokenization of texts into hashed word and punctuation tokens for the classifiers."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gripewatch.llm.batches import (
    concatenate,
    sliding_uint64_view,
    expand_counts,
    find_runs,
    splitmix64_finalize,
    starts_run,
    to_utf8_bytes,
)

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Tokens:
    """The flattened, lowercased tokens of a batch of texts, each with its `hash` and `owner` (the index of its text).

    A token is either a run of ASCII punctuation or a word: a run of any other characters except spaces and
    control characters.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = concatenate(to_utf8_bytes(pc.utf8_lower(texts)), b" ")
        byte_classes = _BYTE_CLASSES[data]
        starts, lengths = find_runs(byte_classes)
        is_token = byte_classes[starts] != _SPACE
        starts = starts[is_token]
        self._length = lengths[is_token]
        self.owner = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )

        blocks = sliding_uint64_view(data)
        self._head = blocks[starts] & _PREFIX_MASKS[np.minimum(self._length, 8)]
        hash_sums = self._head.copy()
        token_idx, block_idx = expand_counts((self._length - 1) >> 3)
        block_offset = 8 * block_idx + 8
        tail_blocks = (
            blocks[starts[token_idx] + block_offset]
            & _PREFIX_MASKS[np.minimum(self._length[token_idx] - block_offset, 8)]
        )
        np.add.at(
            hash_sums,
            token_idx,
            splitmix64_finalize(
                splitmix64_finalize(tail_blocks) + block_offset.astype(np.uint64)
            ),
        )
        self.hash = splitmix64_finalize(hash_sums)

    def words_and_stems(
        self, stem_bytes: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and hashes for each text's distinct tokens, then for their stems (prefixes up to 8 bytes)."""
        dedup_keys = self.hash + self.owner.astype(np.uint64)
        order = np.argsort(dedup_keys)
        distinct_idx = order[starts_run(dedup_keys[order])]
        text_idx = self.owner[distinct_idx]
        length = self._length[distinct_idx]
        head = self._head[distinct_idx]
        yield text_idx, self.hash[distinct_idx]
        for n_bytes in stem_bytes:
            longer_idx = np.flatnonzero(length > n_bytes)
            yield text_idx[longer_idx], splitmix64_finalize(
                ~(head[longer_idx] & _PREFIX_MASKS[n_bytes])
            )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and hashes of all bigrams. All bigrams of two identical tokens share one hash."""
        first, second = self.hash[:-1], self.hash[1:]
        in_same_text = self.owner[1:] == self.owner[:-1]
        return (
            self.owner[1:][in_same_text],
            (splitmix64_finalize(3 * first + second) * (first != second))[in_same_text],
        )

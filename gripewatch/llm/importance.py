"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two generative models, fitted to the target and raw corpora, assign a probability to every hashed unigram and
bigram. A document's importance weight is its likelihood ratio under these models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to the weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, shiftrightunsigned, xxhash64

from gripewatch.llm.batches import slice_udf, iter_text_slices
from gripewatch.llm.documents import (
    DOC_KEY,
    with_doc_key,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.llm.tokens import Tokens
from gripewatch.operators.numbering import number_rows
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package

BUCKET_BITS = 13
SEED = 42

# Smooth the target model with the raw model as a prior, weighted at this many pseudo-counts per bucket.
_PRIOR_PER_BUCKET = 10
_UNIFORM_BITS = 52


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Compute the target-to-raw log probability ratio for each of the 2^`bucket_bits` hash buckets.

    All rows of both inputs are counted, including duplicates. If either has no text, every ratio
    is 1 and resampling is uniform.
    """
    target_counts, raw_counts = (
        _count_ngrams(docs, bucket_bits) for docs in (target_docs, raw_docs)
    )
    if not raw_counts.any():
        return raw_counts
    raw_model = (raw_counts + 1) / (raw_counts + 1).sum()
    target_model = target_counts + _PRIOR_PER_BUCKET * len(raw_model) * raw_model
    return np.log(target_model / target_model.sum() / raw_model)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = SEED
) -> DataFrame:
    """Add `log_weight`, `draw` and `selected` to every document.

    `draw` is the 1-based sampling rank. The top `fraction` of documents, rounded to a whole number, are selected.
    The noise is a hash of the seed, id and text, so the result is deterministic across clusters and retries.
    A text without tokens has a log weight of 0. See `documents` for edge cases.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to select must be from 0 to 1, got {fraction}.")
    keyed_docs = with_doc_key(docs)
    log_weight_udf = slice_udf(
        docs.sparkSession, partial(_compute_log_weights, log_ratios), "double"
    )
    log_weights = materialize(
        keyed_docs.select(
            *DOC_KEY, log_weight_udf(text_or_empty()).alias("log_weight")
        ).dropDuplicates(DOC_KEY)
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    perturbed = log_weights.withColumn(
        "perturbed", col("log_weight") - log(-log(uniform))
    )
    ranked, n_docs = number_rows(perturbed, [desc("perturbed"), *DOC_KEY])
    return restore_columns_with_results(
        keyed_docs.join(ranked, DOC_KEY),
        docs,
        log_weight=col("log_weight"),
        draw=col("row_no") + 1,
        selected=col("row_no") < round(fraction * n_docs),
    )


def _count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams by hash bucket.

    Counts are pre-aggregated, so each task shuffles, and the driver collects, at most one count per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch_slice in iter_text_slices(batches):
            for _, buckets in _hash_ngrams(batch_slice["text"], bucket_bits):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
        )

    ship_package(docs.sparkSession)
    partial_counts = (
        alias_passthrough_columns(docs)
        .select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, "bucket long, n long")
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    ).astype(float)


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> np.ndarray:
    log_weights = np.zeros(len(texts))
    for doc_indices, buckets in _hash_ngrams(texts, len(log_ratios).bit_length() - 1):
        log_weights += np.bincount(doc_indices, log_ratios[buckets], len(texts))
    return log_weights


def _hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and hash buckets of all unigrams, then of all bigrams."""
    tokens = Tokens(texts)
    for doc_indices, hashes in ((tokens.owner, tokens.hash), tokens.pairs()):
        yield doc_indices, (hashes >> 64 - bucket_bits).view(np.int64)

"""Document toxicity scoring with sentence-level attribution, trained on document labels only.

This is multiple-instance learning. A logistic model gives each sentence a probability of being offensive, and a
document is toxic if any of its sentences is (noisy-OR). Fitting to document-level labels attributes toxicity to
sentences unlike those in clean documents. Toxic labels that no sentence explains are absorbed by one small *leak*
term per document, so length alone never increases the score.

The model's features, or *cues*, are words and stems that are much more frequent in toxic documents. Spark counts and
selects them, and encodes each sentence as feature indices. Only this compact encoding is collected to fit the weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log, xxhash64

from gripewatch.llm.batches import find_runs, slice_udf, iter_text_slices
from gripewatch.llm.documents import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.llm.tokens import Tokens
from gripewatch.operators.small_tables import broadcast_if_small
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package

THRESHOLD = 0.3
MAX_TRAINING_DOCS = 30_000
MAX_FEATURES = 2_048
STEM_BYTES = range(3, 9)

_MIN_TOXIC_DOCS = 2
_MIN_LIFT = 3
_WEAK_EVIDENCE_LLR = 6.0
_PRIOR_LOG_ODDS = -7.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_PREFILTER_BITS = 20
_COUNT_COLUMNS = ("clean_uses", "toxic_uses", "clean_docs", "toxic_docs")
_SCORE_SCHEMA = "score double, offending_sentences array<struct<sentence_no:int,score:double,sentence:string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model over `cues`, the sorted hashes of the selected features.

    A sentence's log-odds are `bias` plus the `weights` of the features it contains. Only the increase over a sentence
    with no features contributes to the score. `leak` is the log-odds of a document with no features.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_cues: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on the documents labelled by the `toxic` column of `labels` (1 for toxic, 0 for clean).

    If more than `max_training_docs` ids are labelled, a deterministic sample of that size is used. Labels with a
    null id or value are ignored. Rows are deduplicated by id: an id is toxic if any of its labels is, and its
    lexicographically greatest text is used. If either class is missing, no features are selected and every score is 0.

    Every word and stem in the sample is a candidate feature. It must occur in at least two toxic documents and be at
    least three times as frequent in toxic documents as in clean ones. The top `max_cues` by log-likelihood ratio
    are kept.
    """
    ship_package(docs.sparkSession)
    sample = materialize(_training_sample(docs, labels, max_training_docs))
    cues, llr = _select_features(sample, max_cues)
    if not len(cues):
        return ToxicityModel(cues, llr, _PRIOR_LOG_ODDS, -np.inf)
    bags = sample.mapInArrow(
        partial(_encode_documents, cues), "toxic boolean, sentences array<array<int>>"
    )
    distinct_bags = (
        materialize(bags.groupBy(bags.columns).count()).orderBy(bags.columns).toArrow()
    )
    return ToxicityModel(cues, *_fit_noisy_or(distinct_bags, llr))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document from its text alone, adding `score`, `predicted` and `offending_sentences` columns.

    `score` is the probability that the document is toxic; for empty text it is just the leak probability. `predicted`
    is 1 if `score >= threshold`, else 0. `offending_sentences` lists the sentences that reach the threshold on their
    own, and always includes the highest-scoring sentence of a document predicted toxic. Sentence numbers are
    zero-based. See `documents` for other edge cases.
    """
    score_udf = slice_udf(
        docs.sparkSession, partial(_score_batch, model, threshold), _SCORE_SCHEMA
    )
    return restore_columns_with_results(
        alias_passthrough_columns(docs).withColumn(
            "scored", score_udf(text_or_empty())
        ),
        docs,
        score=col("scored.score"),
        predicted=(col("scored.score") >= threshold).cast("int"),
        offending_sentences=col("scored.offending_sentences"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with only the input columns."""
    return restore_columns_with_results(
        score_toxicity(alias_passthrough_columns(docs), model, threshold).filter(
            col("predicted") == 0
        ),
        docs,
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return non-empty sentences and their text indices, splitting at newlines and at `.!?` followed by a space."""
    for terminator in ".!?":
        texts = pc.replace_substring(texts, f"{terminator} ", f"{terminator}\n")
    lines = pc.split_pattern(texts, "\n")
    sentences = pc.utf8_trim_whitespace(lines.flatten())
    is_non_empty = pc.not_equal(sentences, "")
    return (
        sentences.filter(is_non_empty),
        lines.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def _lookup_features(
    cues: np.ndarray, features: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `features` in the sorted `cues` and return the text and feature indices of the matches, sorted by both."""
    # A lookup table on the high bits of the hashes filters out most non-matches before the binary search.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[cues >> 64 - _PREFILTER_BITS] = True
    matches = []
    for text_idx, hashes in features:
        candidate_idx = np.flatnonzero(
            prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        feature_idx = np.searchsorted(cues, hashes[candidate_idx]).clip(
            max=len(cues) - 1
        )
        matches.append(
            (text_idx[candidate_idx] << 32 | feature_idx)[
                cues[feature_idx] == hashes[candidate_idx]
            ]
        )
    packed_pairs = np.sort(np.concatenate(matches))
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    return list(Tokens(texts).words_and_stems(STEM_BYTES))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_training_docs: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    sampled_labels = broadcast_if_small(
        sampled_labels.limit(max_training_docs), max_training_docs
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return (
        labelled_docs.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _select_features(sample: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected features and their log-likelihood ratios (LLR) for the toxic class."""
    partial_counts = sample.mapInArrow(
        _feature_counts, ", ".join(f"{name} long" for name in ("cue", *_COUNT_COLUMNS))
    )
    summed_counts = partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    is_total = col("cue").isNull()
    counts = materialize(
        summed_counts.filter(is_total | (col("toxic_docs") >= _MIN_TOXIC_DOCS))
    )
    totals = counts.filter(is_total).first() or dict.fromkeys(_COUNT_COLUMNS, 0)

    rates = {name: col(name) / max(totals[name], 1) for name in _COUNT_COLUMNS}
    has_term_lift, has_doc_lift = (
        rates[f"toxic_{unit}"] >= _MIN_LIFT * rates[f"clean_{unit}"]
        for unit in ("uses", "docs")
    )
    toxic = col("toxic_uses")
    clean = col("clean_uses")
    total_toxic, total_clean = (
        lit(float(totals[name])) for name in ("toxic_uses", "clean_uses")
    )
    llr = (
        _entropy(total_toxic, total_clean)
        - _entropy(toxic, clean)
        - _entropy(total_toxic - toxic, total_clean - clean)
    )
    candidates = counts.filter(~is_total & has_term_lift & has_doc_lift).select(
        "cue", llr.alias("evidence")
    )
    top_features = (
        candidates.filter(col("evidence") > 1)
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cues = top_features["cue"].to_numpy().view(np.uint64)
    order = np.argsort(cues)
    return cues[order], top_features["evidence"].to_numpy()[order]


def _entropy(toxic_count: Column, clean_count: Column) -> Column:
    """Return the label entropy in nats, multiplied by the total count."""
    total = greatest(toxic_count + clean_count, lit(1))
    return sum(
        count * log(total / greatest(count, lit(1)))
        for count in (toxic_count, clean_count)
    )


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's term and document frequencies by feature and class, plus a totals row with a null `cue`."""
    for docs in iter_text_slices(batches):
        labels = docs["toxic"].cast(pa.int64()).to_numpy()
        doc_idx, hashes = map(
            np.concatenate, zip(*_features(docs["text"]), strict=True)
        )
        vocab, feature_idx = np.unique(hashes, return_inverse=True)
        distinct_idx = np.unique(doc_idx * len(vocab) + feature_idx, return_index=True)[
            1
        ]
        bin_idx = labels[doc_idx] * len(vocab) + feature_idx
        term_freq, doc_freq = (
            np.bincount(bins, minlength=2 * len(vocab)).reshape(2, -1)
            for bins in (bin_idx, bin_idx[distinct_idx])
        )
        yield pa.record_batch(
            [vocab.view(np.int64), *term_freq, *doc_freq], ["cue", *_COUNT_COLUMNS]
        )
        totals = np.append(term_freq.sum(axis=1), np.bincount(labels, minlength=2))
        yield pa.record_batch(
            [pa.nulls(1, pa.int64()), *totals[:, None]], ["cue", *_COUNT_COLUMNS]
        )


def _encode_documents(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as one list of feature indices per sentence, omitting sentences with no features."""
    for docs in iter_text_slices(batches):
        sentences, doc_idx = split_sentences(docs["text"])
        sentence_idx, feature_idx = _lookup_features(cues, _features(sentences))
        starts, _ = find_runs(sentence_idx)
        sentence_counts = np.bincount(
            doc_idx[sentence_idx[starts]], minlength=len(docs)
        )
        encoded_sentences = pa.ListArray.from_arrays(
            np.append(starts, len(feature_idx)), pa.array(feature_idx, pa.int32())
        )
        encoded_docs = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sentence_counts)), encoded_sentences
        )
        yield pa.record_batch([docs["toxic"], encoded_docs], ["toxic", "sentences"])


def _fit_noisy_or(bags: pa.Table, llr: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak by regularized maximum likelihood using Adam.

    Weights are constrained to be non-negative so that no word can offset an insult in the same sentence. The L2
    penalty is stronger for features with a lower `llr`, which keeps the weights of spurious features near zero.
    """
    is_toxic = bags["toxic"].to_numpy()
    counts = bags["count"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    bag_idx, sentence_idx = (
        lists.value_parent_indices().to_numpy()
        for lists in (sentences, sentences.flatten())
    )
    feature_idx = sentences.flatten().flatten().to_numpy()
    l2_penalty = (_WEAK_EVIDENCE_LLR / llr) ** 4

    params = np.append(np.zeros(len(llr)), [_PRIOR_LOG_ODDS, _PRIOR_LOG_ODDS])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, (bias, leak) = params[:-2], params[-2:]
        logits = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        hazard = _softplus(leak) + np.bincount(
            bag_idx, _softplus(logits) - _softplus(bias), len(is_toxic)
        )
        grad_hazard = counts * np.where(
            is_toxic, -1 / np.expm1(hazard.clip(1e-12, 50)), 1
        )
        grad_weights = np.bincount(
            feature_idx,
            (grad_hazard[bag_idx] * _sigmoid(logits))[sentence_idx],
            len(weights),
        )
        grad_bias = grad_hazard[bag_idx] @ (_sigmoid(logits) - _sigmoid(bias))
        grad_leak = grad_hazard.sum() * _sigmoid(leak)
        gradient = np.append(
            grad_weights + l2_penalty * weights,
            params[-2:] - _PRIOR_LOG_ODDS + [grad_bias, grad_leak],
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * min(1, 4 * (1 - step / _TRAINING_STEPS))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return params[:-2], *params[-2:].tolist()


def _score_batch(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> list[tuple]:
    sentences, doc_idx = split_sentences(texts)
    sentence_idx, feature_idx = _lookup_features(model.cues, _features(sentences))
    logits = model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences)
    )
    hazards = _softplus(logits) - _softplus(model.bias)
    doc_scores = -np.expm1(
        -_softplus(model.leak) - np.bincount(doc_idx, hazards, len(texts))
    )

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    first_sentence_idx = np.searchsorted(doc_idx, np.arange(len(texts)))
    offending_sentences = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(
        (doc_scores[doc_idx] >= threshold)
        & (sentence_scores >= np.minimum(max_scores, threshold)[doc_idx])
    ):
        offending_sentences[doc_idx[i]].append(
            (
                i - first_sentence_idx[doc_idx[i]],
                sentence_scores[i],
                sentences[i].as_py(),
            )
        )
    return list(zip(doc_scores.tolist(), offending_sentences, strict=True))


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is not offensive. These terms are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - _softplus(logits))

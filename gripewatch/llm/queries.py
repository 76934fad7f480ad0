"""Queries that apply each corpus operator to a folder of tables, reducing long outputs to SHA-256 digests.

The folder contains `documents`, `pages`, `benchmark` and `labels`, each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    count,
    count_if,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gripewatch.llm import bpe, importance, toxicity
from gripewatch.llm.decontamination import mark_contamination
from gripewatch.llm.exact_dedup import mark_exact_copies
from gripewatch.llm.html_extraction import extract_main_text
from gripewatch.llm.line_dedup import remove_repeated_lines
from gripewatch.llm.simhash import mark_near_copies
from gripewatch.llm.substring_dedup import remove_repeated_passages
from gripewatch.llm.suffix_dedup import remove_repeated_bytes
from gripewatch.operators.small_tables import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated runs of lines and a digest of its text with later occurrences removed."""
    return remove_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        "repeated_runs",
        "removed_runs",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a count and digest of the matching item ids."""
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    ).drop("html")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_round_trip(
        _read_texts(spark, folder), load_default_tokenizer()
    ).drop("token_ids")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return mark_exact_copies(_read_texts(spark, folder)).drop("text")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return mark_near_copies(_read_texts(spark, folder)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences, and whether it is in the holdout set."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, folder), train_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes in each document that duplicate text in an earlier document, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag the ones selected by resampling.

    The sampling fraction equals the fraction of high-quality labels, or 1 if no documents are labelled.
    """
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    is_good = col("quality") == 1
    n_good, n_labelled = labels.agg(count_if(is_good), count("quality")).first()
    target_docs = docs.join(
        broadcast_if_small(labels.filter(is_good).select("doc_id"), n_good),
        "doc_id",
        "left_semi",
    )
    sample_fraction = n_good / n_labelled if n_labelled else 1
    return importance.resample(
        docs, importance.fit_log_ratios(target_docs, docs), sample_fraction
    ).drop("text")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a fixed 25% split for evaluation."""
    return toxicity.train(
        _read_texts(spark, folder),
        read_table(spark, folder, "labels").filter(~_is_held_out()),
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def tokenize_round_trip(docs: DataFrame, tokenizer: bpe.Tokenizer) -> DataFrame:
    """Return each document's `token_ids`, their count and digest, and the digest of the decoded text."""
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")

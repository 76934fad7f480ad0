"""Pipeline that cleans and tokenizes raw documents for language model training.

Each stage takes a session, the previous stage's output, and the corpus directory, from which it reads labels or
benchmark items. All stages except the last only filter rows. See the operators in `gripewatch.llm` for how they
handle null ids and texts, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from gripewatch.llm.decontamination import drop_contaminated
from gripewatch.llm.exact_dedup import drop_exact_duplicates
from gripewatch.llm.queries import (
    load_default_tokenizer,
    read_table,
    tokenize_round_trip,
    train_toxicity_model,
)
from gripewatch.llm.simhash import drop_near_duplicates
from gripewatch.llm.toxicity import drop_toxic
from gripewatch.runtime import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. Empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the tokens and the decoded text."""
    return tokenize_round_trip(docs, load_default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_path = scratch.temporary_path(spark)
        with scratch.scope(spark):
            docs = scratch.save_table(stage(spark, docs, sf_dir), result_path)
    return docs

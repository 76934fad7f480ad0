"""Small test corpora. All texts are synthetic."""

import hashlib
import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gripewatch.llm.bpe import Tokenizer
from gripewatch.llm.queries import load_default_tokenizer

Texts = dict[int, str | None]

PASSAGE = "\n".join(
    " ".join(f"{line}{number}" for number in range(15)) for line in ("first", "second")
)
LONG_TEXT = (
    "\n".join(f"line {number} of a long text" for number in range(40_000))
    + "z" * 100_000
)
# Names that collide with the operators' intermediate columns or need quoting.
CLASHING_NAMES = "doc_no text_hash carried_2 n pos found cut digest claim bits word words lines window scored place a.b `c`".split()


def require_tokenizer() -> Tokenizer:
    """Load the tokenizer from TOKENIZER_DIR, or skip the test if that variable is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_default_tokenizer()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of the `CLASHING_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows."""
    schema = pa.schema([(id_column, pa.int64()), (text_column, pa.string())])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def read_column_by_id(
    folder: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read one column of a Parquet table into a dict keyed by the id in the table's first column."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_overlapping_texts(
    seed: int,
    n_docs: int,
    vocabulary: Sequence[str],
    separators: Sequence[str],
    longest: int,
) -> Texts:
    """Generate texts with shuffled ids that repeat spans of up to `longest` tokens within and across documents."""
    rng = random.Random(seed)
    sequences: list[list[str]] = []
    for _ in range(n_docs):
        sequence: list[str] = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice([*sequences, sequence])
            span_length = rng.randint(1, longest)
            start = rng.randint(0, len(source))
            sequence += (
                source[start : start + span_length]
                if rng.random() < 0.6
                else rng.choices(vocabulary, k=span_length)
            )
        sequences.append(
            list(rng.choice(sequences))
            if sequences and rng.random() < 0.1
            else sequence
        )
    texts = [
        "".join(token + rng.choice(separators) for token in sequence)
        for sequence in sequences
    ]
    return dict(
        zip(
            rng.sample(range(-n_docs, 5 * n_docs), n_docs + 2),
            [*texts, None, ""],
            strict=True,
        )
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()

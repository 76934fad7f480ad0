"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles at known offsets. It matches any document span of the
same length that contains the whole set. With a window's shingles sorted by ascending corpus frequency, full
containment needs a prefix of only one shingle, so the rarest is used as the join key. Length and positional
filters prune the candidates, and the rest are verified shingle by shingle.

Shingles are compared as text, never as hashes. Everything runs as built-in Spark expressions.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_sort,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    transform,
    translate,
)

from gripewatch.llm.documents import (
    DOC_KEY,
    with_doc_key,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.operators.joins import salted_join
from gripewatch.runtime.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 64 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_BYTES_PER_BROADCAST_ROW = 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `contaminated` to every document.

    `benchmark` has `item_id` and `text`. Words are compared after lowercasing A-Z. A window is `window_words`
    consecutive words of an item; a shorter item is one window, and one without words has none. `n_hit` counts
    the words covered by any matching window, and `item_ids` is the sorted list of items with a match.
    A document is contaminated if `n_hit` is non-zero and at least `threshold_percent` percent of `n_words`.

    Item ids are deduplicated. An item with a null id counts towards `n_hit` but is not listed. See `documents`
    for the other edge cases.
    """
    keyed_docs = with_doc_key(docs)
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    occurrences = materialize(
        _find_occurrences(keyed_docs, windows, window_words, max_broadcast_bytes)
    )
    item_matches = salted_join(
        occurrences.select(*DOC_KEY, "window").distinct(),
        windows,
        "window",
        spread_by="doc_no",
    )
    items_per_doc = item_matches.groupBy(DOC_KEY).agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    with_word_counts = keyed_docs.withColumn("n_words", F.size(_words()).cast("long"))
    with_coverage = with_word_counts.join(
        _compute_coverage(occurrences).drop("n_words").join(items_per_doc, DOC_KEY),
        DOC_KEY,
        "left",
    )
    return restore_columns_with_results(
        with_coverage.withColumn("n_hit", coalesce("n_hit", lit(0))),
        docs,
        n_words=col("n_words"),
        n_hit=col("n_hit"),
        item_ids=coalesce("item_ids", array()),
        contaminated=_is_contaminated(threshold_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, returning only the input columns."""
    keyed_docs = with_doc_key(docs)
    occurrences = _find_occurrences(
        keyed_docs,
        materialize(_build_benchmark_windows(benchmark, window_words)),
        window_words,
        MAX_BROADCAST_BYTES,
    )
    contaminated_keys = materialize(
        _compute_coverage(occurrences)
        .filter(_is_contaminated(threshold_percent))
        .select(DOC_KEY)
    )
    return restore_columns_with_results(
        keyed_docs.join(contaminated_keys, DOC_KEY, "left_anti"), docs
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, where `window` is an array of words."""
    items = alias_passthrough_columns(benchmark, ["item_id", "text"]).select(
        "item_id", _words().alias("words")
    )
    windows = items.select(
        "item_id", explode(_sliding_windows("words", window_words)).alias("window")
    )
    return windows.filter(F.size("window") > 0).distinct()


def _find_occurrences(
    keyed_docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return the document and `start` position of every occurrence of each `window`."""
    shingles = transform(
        _sliding_windows("window", SHINGLE_WORDS), lambda words: array_join(words, " ")
    )
    shingle_sets = windows.select("window").distinct().withColumn("shingles", shingles)
    window_shingles = shingle_sets.select(
        "window", "shingles", posexplode("shingles").alias("offset", "shingle")
    )
    postings = materialize(
        _build_postings(
            keyed_docs,
            window_shingles.select("shingle").distinct(),
            max_broadcast_bytes,
        )
    )
    frequencies = materialize(postings.groupBy("shingle").agg(count("*").alias("n")))

    # Skip windows whose rarest shingle is absent from the corpus, since they cannot match.
    rarity_spec = Window.partitionBy("window").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", row_number().over(rarity_spec))
        .filter((col("rarity") == 1) & col("n").isNotNull())
        .drop("rarity", "n")
    )

    max_offset = max(window_words - SHINGLE_WORDS, 0)
    context_spec = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("pos")
        .rangeBetween(-max_offset, max_offset)
    )
    with_context = postings.distinct().withColumn(
        "nearby", collect_list(struct("pos", "shingle")).over(context_spec)
    )
    candidates = (
        salted_join(
            with_context, prefixes, "shingle", sizes=frequencies, spread_by="doc_no"
        )
        .withColumn("start", col("pos") - col("offset"))
        .filter(
            (col("start") >= 0) & (col("start") + F.size("window") <= col("n_words"))
        )
        .filter(F.size("nearby") >= F.size("shingles"))
    )
    required_shingles = transform(
        "shingles",
        lambda shingle, offset: struct(
            (col("start") + offset).alias("pos"), shingle.alias("shingle")
        ),
    )
    is_contained = F.size(array_except(required_shingles, "nearby")) == 0
    return candidates.filter(is_contained).select(
        *DOC_KEY, "n_words", "start", "window"
    )


def _build_postings(
    keyed_docs: DataFrame, vocabulary: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Build a positional index with the document and `pos` of every occurrence of a benchmark `shingle`."""
    vocabulary = materialize(vocabulary)
    estimated_bytes, widths = vocabulary.agg(
        F.sum(octet_length("shingle") + _BYTES_PER_BROADCAST_ROW),
        collect_set(F.size(split("shingle", " "))),
    ).first()
    tokenized = keyed_docs.select(*DOC_KEY, _words().alias("words")).withColumn(
        "n_words", F.size("words")
    )
    shifted_words = (
        F.slice("words", offset + 1, col("n_words")).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    )
    positions = tokenized.select(
        *DOC_KEY, "n_words", posexplode(arrays_zip(*shifted_words)).alias("pos", "next")
    )

    def build_shingle(width: int) -> Column:
        parts = (col(f"next.word_{offset}") for offset in range(width))
        return reduce(lambda acc, word: concat(acc, lit(" "), word), parts)

    # Only items shorter than a shingle add extra widths. A shingle that runs past the document end is null.
    exploded_shingle = explode(array(*map(build_shingle, widths or [SHINGLE_WORDS])))
    shingles = positions.select(
        *DOC_KEY, "n_words", "pos", exploded_shingle.alias("shingle")
    )
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        return shingles.join(broadcast(vocabulary), "shingle", "left_semi")
    return salted_join(shingles, vocabulary, "shingle", spread_by="doc_no")


def _compute_coverage(occurrences: DataFrame) -> DataFrame:
    """Compute `n_hit` for each document: the number of words covered by at least one occurrence."""
    end = col("start") + F.size("window")
    preceding_spec = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = greatest(
        end - greatest("start", F.max(end).over(preceding_spec)), lit(0)
    )
    return (
        occurrences.withColumn("new", added_coverage)
        .groupBy(*DOC_KEY, "n_words")
        .agg(F.sum("new").alias("n_hit"))
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words").cast("long")
    )


def _words() -> Column:
    """Tokenize `text` into lowercase words. `translate` plus `split` takes a third of the time of a regex."""
    normalized = translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _sliding_windows(words_col: str, size: int) -> Column:
    """Return all sliding windows of `size` words, or a single window of all words if there are fewer."""
    starts = sequence(lit(1), greatest(F.size(words_col) - size + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words_col, start, size))

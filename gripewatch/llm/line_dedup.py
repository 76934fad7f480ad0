"""Line-level deduplication that removes later occurrences of repeated runs using a distributed suffix array.

Each line is mapped to an id, turning documents into id sequences whose suffixes are sorted by prefix doubling.
Adjacent suffixes share the longest prefixes, so each repeated run corresponds to a suffix array interval whose
longest common prefixes (LCP) are at least the run's length. Every suffix in the interval except the earliest
starts a duplicate. The implementation uses only built-in Spark expressions.

A repeat cannot span a line that occurs only once. Unique lines split documents into *segments*, and each suffix
ends at its segment boundary, so only the repeated part of the corpus needs to be sorted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gripewatch.llm.documents import (
    DOC_KEY,
    with_doc_key,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.operators.joins import salted_join
from gripewatch.operators.numbering import number_rows
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import task_count

MIN_LINES = 1

_POSITION_KEY = [*DOC_KEY, "pos"]


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Add `n_lines`, `n_removed`, `repeated_runs`, `removed_runs` and `kept_text` to every document.

    A line is removed if it belongs to a run of at least `min_lines` lines that also starts in an earlier document
    or earlier in the same one. Runs are detected on the original input. Lines are split on line feeds and compared
    without normalization. Blank lines are ignored in comparisons and removed only between two removed lines.

    Runs are reported as zero-based line ranges from `start` (inclusive) to `end` (exclusive). `repeated_runs` holds
    the maximal runs that occur more than once, including first occurrences. An empty text has no lines. See
    `documents` for other edge cases.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    keyed_docs = with_doc_key(docs)
    suffixes = sort_suffixes(_build_segment_suffixes(keyed_docs, min_lines))
    repeats = materialize(_find_repeats(suffixes, min_lines))
    repeated_suffixes = salted_join(
        suffixes, repeats, "ranks", sizes=repeats, spread_by="doc_no"
    )

    non_blank_indices = array_compact(
        transform("lines", lambda line, index: when(_is_non_blank(line), index))
    )
    docs_with_runs = (
        keyed_docs.join(
            _repeated_runs_by_document(repeated_suffixes, min_lines), DOC_KEY, "left"
        )
        .withColumn("lines", _split_lines())
        .withColumn("filled", non_blank_indices)
        .withColumns(
            {name: _to_line_numbers(name) for name in ("repeated_runs", "removed_runs")}
        )
    )
    kept_starts = array_prepend(col("removed_runs.end"), 0)
    kept_ends = array_append(col("removed_runs.start"), size("lines"))
    kept_slices = zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return restore_columns_with_results(
        docs_with_runs.withColumn("kept_lines", flatten(kept_slices)),
        docs,
        n_lines=size("lines").cast("long"),
        n_removed=(size("lines") - size("kept_lines")).cast("long"),
        repeated_runs=col("repeated_runs"),
        removed_runs=col("removed_runs"),
        kept_text=array_join("kept_lines", "\n"),
    )


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling, appending one rank per iteration to `ranks` (initially just the line id).

    Element k ranks the first 2^k lines, so the arrays sort in suffix order and are equal only for equal suffixes.
    A segment is excluded from further iterations once the prefix length covers it.
    """
    active = materialize(suffixes)
    max_segment_size = active.agg(F.max("size")).first()[0] or 0
    completed, prefix_length = [], 1
    while prefix_length < max_segment_size:
        completed.append(active.filter(col("size") <= prefix_length))
        ranked = _rank_pairs(active.filter(col("size") > prefix_length))
        prefix_length *= 2
        active = materialize(ranked.withColumn("pair", _rank_pair_key(prefix_length)))
    return reduce(DataFrame.unionByName, completed, active).drop("pair", "size")


def compute_common_prefix_lengths(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute `common`, the LCP length in lines, for the suffixes `a` and `b` at each `slot`.

    If the first k ranks match, so do the first 2^(k-1) lines. Each iteration skips those lines and looks up the
    remaining suffixes, which have fewer matching ranks.
    """
    mismatches = zip_with(
        "a.ranks", "b.ranks", lambda rank_a, rank_b: ~rank_a.eqNullSafe(rank_b)
    )
    n_matching = array_position(array_append(mismatches, True), True) - 1
    step = when(n_matching > 0, F.pow(lit(2), n_matching - 1).cast("long")).otherwise(0)
    lcp = least(col("common") + step, "limit")
    pairs = pairs.withColumn("common", lit(0))
    completed = []
    while True:
        pairs = materialize(
            pairs.withColumns(
                {"common": lcp, "open": (n_matching > 1) & (lcp < col("limit"))}
            )
        )
        completed.append(pairs.filter(~col("open")).select("slot", "common"))
        pairs = pairs.filter("open")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        for side in "ab":
            origin = col(side)["place"]
            join_keys = {name: origin[name] for name in DOC_KEY} | {
                "pos": origin["pos"] + col("common")
            }
            joined = pairs.withColumns(join_keys).join(
                suffixes.select(*_POSITION_KEY, "ranks"), _POSITION_KEY
            )
            pairs = joined.withColumn(
                side, col(side).withField("ranks", col("ranks"))
            ).select(pairs.columns)


def _build_segment_suffixes(keyed_docs: DataFrame, min_lines: int) -> DataFrame:
    """Build one suffix per line of each segment. `size` is the segment length; `pos` indexes non-blank lines."""
    texts = keyed_docs.select(
        *DOC_KEY,
        posexplode(F.filter(_split_lines(), _is_non_blank)).alias("pos", "line"),
    )
    lines = materialize(
        texts.select(
            *_POSITION_KEY, unhex(substring(sha2("line", 256), 1, 32)).alias("digest")
        )
    )
    repeated_digests = (
        lines.groupBy("digest").agg(count("*").alias("n")).filter(col("n") > 1)
    )
    ids = materialize(
        repeated_digests.withColumn("line_id", monotonically_increasing_id())
    )
    sequence = salted_join(lines, ids, "digest", sizes=ids, spread_by="doc_no").select(
        *_POSITION_KEY, "line_id"
    )

    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    return (
        sequence.distinct()
        .withColumn("stretch", col("pos") - row_number().over(_document_window()))
        .select(
            *_POSITION_KEY,
            array("line_id").alias("ranks"),
            (F.max("pos").over(segment_window) - col("pos") + 1).alias("length"),
            count("*").over(segment_window).alias("size"),
        )
        .filter(col("size") >= min_lines)
        .withColumn("pair", _rank_pair_key(1))
    )


def _rank_pair_key(prefix_length: int) -> Column:
    """Return the sort key for the first 2 * `prefix_length` lines, or null if `prefix_length` covers the suffix."""
    second_half = lead("ranks", prefix_length).over(_document_window())
    return when(
        col("length") > prefix_length,
        array_prepend(second_half, element_at("ranks", -1)),
    )


def _rank_pairs(suffixes: DataFrame) -> DataFrame:
    """Append a rank ordered by `pair` to `ranks`. Frequent pairs are ranked once and salted to avoid join skew."""
    salted = suffixes.withColumn(
        "share", pmod(xxhash64(*DOC_KEY), lit(task_count(suffixes.sparkSession)))
    )
    pairs = salted.filter(col("pair").isNotNull()).select("pair", "share").distinct()
    sorted_pairs = pairs.repartitionByRange("pair").sortWithinPartitions("pair")
    ranked = sorted_pairs.withColumn("rank", monotonically_increasing_id()).withColumn(
        "rank", F.min("rank").over(Window.partitionBy("pair"))
    )
    new_ranks = when(col("rank").isNull(), col("ranks")).otherwise(
        array_append("ranks", col("rank"))
    )
    return (
        salted.join(ranked, ["pair", "share"], "left")
        .withColumn("ranks", new_ranks)
        .select(suffixes.columns)
    )


def _find_repeats(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Find distinct suffixes that start a repeat, with its length `repeat` and its interval's `earliest` position."""
    distinct_suffixes = (
        suffixes.filter(col("length") >= min_lines)
        .groupBy("ranks", "length")
        .agg(count("*").alias("n"), F.min(struct(*_POSITION_KEY)).alias("place"))
    )
    suffix_array = number_rows(distinct_suffixes, ["ranks"]).rows.withColumnRenamed(
        "row_no", "slot"
    )
    entry = struct("ranks", "length", "place")
    neighbours = (
        suffix_array.select((col("slot") + 1).alias("slot"), entry.alias("a"))
        .join(suffix_array.select("slot", entry.alias("b")), "slot")
        .filter(col("a.ranks")[0] == col("b.ranks")[0])
        .withColumn("limit", least("a.length", "b.length"))
    )
    intervals = _intervals(
        compute_common_prefix_lengths(neighbours, suffixes).filter(
            col("common") >= min_lines
        )
    )

    # Identical suffixes share a slot, which forms its own interval unless it belongs to a wider one.
    members = materialize(
        suffix_array.join(intervals, "slot", "left")
        .withColumn("interval", coalesce("interval", -1 - col("slot")))
        .withColumn(
            "repeat",
            when(col("n") > 1, col("length")).otherwise(col("common").cast("int")),
        )
        .filter(col("repeat").isNotNull())
    )
    earliest = members.groupBy("interval").agg(F.min("place").alias("earliest"))
    return salted_join(members, earliest, "interval", spread_by="slot").select(
        "ranks", "n", "repeat", "earliest"
    )


def _intervals(links: DataFrame) -> DataFrame:
    """Assign an id to each contiguous range of slots. Each row in `links` connects a `slot` to its predecessor."""
    numbered = number_rows(links, ["slot"]).rows.withColumn(
        "interval", col("slot") - col("row_no")
    )
    endpoints = numbered.withColumn("slot", explode(array(col("slot") - 1, "slot")))
    return endpoints.groupBy("slot", "interval").agg(F.max("common").alias("common"))


def _repeated_runs_by_document(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Collect `repeated_runs` and `removed_runs` per document, as ranges of non-blank line positions."""
    pos, doc_window = col("pos"), _document_window()
    repeat_end = pos + col("repeat")
    duplicate_pos = when(struct(*_POSITION_KEY) > col("earliest"), pos)
    preceding_duplicate = F.max(duplicate_pos).over(
        doc_window.rangeBetween(-min_lines, -1)
    )
    following_duplicate = F.max(duplicate_pos).over(
        doc_window.rangeBetween(1, min_lines)
    )
    is_maximal = repeat_end > lag(repeat_end, default=0).over(doc_window)
    boundaries = suffixes.select(
        *DOC_KEY,
        when(is_maximal, struct(pos.alias("start"), repeat_end.alias("end"))).alias(
            "run"
        ),
        when(preceding_duplicate.isNull(), duplicate_pos).alias("start"),
        when(following_duplicate.isNull(), duplicate_pos + min_lines).alias("end"),
    )
    agg_exprs = (
        sort_array(collect_list(name)).alias(name) for name in ("run", "start", "end")
    )
    runs_by_doc = boundaries.groupBy(DOC_KEY).agg(*agg_exprs)
    return runs_by_doc.select(
        *DOC_KEY,
        col("run").alias("repeated_runs"),
        arrays_zip("start", "end").alias("removed_runs"),
    )


def _to_line_numbers(runs_col: str) -> Column:
    """Convert runs from non-blank line positions to original line numbers, using the `filled` lookup array."""
    line_no = col("filled")
    line_ranges = transform(
        runs_col,
        lambda run: struct(
            line_no[run["start"]].alias("start"),
            (line_no[run["end"] - 1] + 1).alias("end"),
        ),
    )
    return coalesce(line_ranges, array())


def _split_lines() -> Column:
    return when(text_or_empty() != "", split(text_or_empty(), "\n")).otherwise(array())


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _document_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("pos")

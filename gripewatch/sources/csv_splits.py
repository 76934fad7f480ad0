"""Parse CSV files too large for one task by reading them as lines and reassembling the records.

Record boundaries depend on all preceding lines, but each line's transition of the "inside quotes" state can be
computed independently: the line preserves, toggles or sets that state. These transitions are composed with a prefix
scan, first within each file split and then across splits using one row per split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from gripewatch.functions.csv_text import has_unclosed_quote
from gripewatch.operators.numbering import number_ranges
from gripewatch.runtime.scratch import materialize

_SPLIT_KEY = ["file", "split"]


def with_line_positions(scan: DataFrame) -> DataFrame:
    """Add the `file`, `split` and `line` position to each line of a text scan. Call this before any reordering."""
    return scan.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the output of `with_line_positions` into non-empty records of any length.

    Each row has its `file`, its starting `line_no` (numbered across all files), the `record` text and a `whole`
    flag. An unclosed quote extends to the end of its file. Those lines are returned as separate records with `whole`
    set to false, so that no single task has to hold them all.
    """
    assigned = _assign_lines_to_records(lines)
    is_single_line = (col("opens_record") & col("closes_record")) | col("swallowed")
    single_line_records = assigned.filter(is_single_line & ~col("text").isin("", "\r"))
    sorted_lines = sort_array(collect_list(struct("row_no", "text")))
    return (
        assigned.filter(~is_single_line)
        .groupBy("file", "line_no")
        .agg(
            array_join(sorted_lines["text"], "\n").alias("record"),
            lit(True).alias("whole"),
        )
        .union(single_line_records.select("file", "row_no", "text", ~col("swallowed")))
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Add each line's `row_no`, its record's starting `line_no`, and flags for opening and closing that record."""
    line_states = materialize(_scan_line_states(lines))
    joined = line_states.join(
        materialize(_scan_split_states(line_states)), _SPLIT_KEY
    ).withColumn("row_no", _row_no())
    return joined.select(
        "file",
        "row_no",
        "text",
        coalesce(
            col("row_no") - _select_by_entry_state("lines_before"), "carried"
        ).alias("line_no"),
        _select_by_entry_state("lines_before").eqNullSafe(0).alias("opens_record"),
        (~_select_by_entry_state("ends_open")).alias("closes_record"),
        coalesce(col("row_no") >= col("unclosed_from"), lit(False)).alias("swallowed"),
    )


def _scan_line_states(lines: DataFrame) -> DataFrame:
    """Compute each line's `ends_open` and `lines_before` for both possible entry states of its split.

    `lines_before` counts the preceding lines of the same record, and is null if the record began in an earlier split.
    """
    text, line = col("text"), col("line")
    transitions = {
        "ends_open_if_closed": has_unclosed_quote(text),
        "ends_open_if_open": ~text.contains('"')
        | has_unclosed_quote(concat(lit('"'), text)),
    }
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy(line)
    record_starts = {
        f"lines_before_if_{state}": when(
            ~lag(f"ends_open_if_{state}", default=is_open).over(split_window), line
        )
        for state, is_open in (("closed", False), ("open", True))
    }
    return (
        _prefix_scan(lines.withColumns(transitions), split_window)
        .withColumns(
            {**record_starts, "ends_split": lead(line).over(split_window).isNull()}
        )
        .withColumns(
            {
                name: line - _forward_fill(col(name), split_window)
                for name in record_starts
            }
        )
        .withColumn("lines_so_far", row_number().over(split_window))
        .drop("line")
    )


def _scan_split_states(line_states: DataFrame) -> DataFrame:
    """Compute each split's `first_row` and whether it starts inside quotes (`entered_open`).

    `carried` is the starting line of the record that continues into the split. `unclosed_from` is the starting line
    of the file's unterminated record, if any.
    """
    last_lines, _ = number_ranges(
        line_states.filter("ends_split").drop("text"), _SPLIT_KEY, "lines_so_far"
    )
    file_window = Window.partitionBy("file").orderBy("split")
    unclosed_start = when(col("ends_open_if_closed"), col("last_start"))
    return (
        _prefix_scan(last_lines.withColumnRenamed("row_no", "first_row"), file_window)
        .withColumn("entered_open", lag("ends_open_if_closed").over(file_window))
        .withColumn(
            "last_start",
            _forward_fill(
                _row_no() - _select_by_entry_state("lines_before"), file_window
            ),
        )
        .withColumn("carried", lag("last_start").over(file_window))
        .withColumn(
            "unclosed_from",
            max_by(unclosed_start, "split").over(Window.partitionBy("file")),
        )
        .select(*_SPLIT_KEY, "first_row", "entered_open", "carried", "unclosed_from")
    )


def _prefix_scan(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative transition up to and including that row."""
    if_closed = col("ends_open_if_closed")
    if_open = col("ends_open_if_open")
    flipped = col("flipped")
    cumulative = {
        "ends_open_if_closed": coalesce("fixed", lit(False)) != flipped,
        "ends_open_if_open": coalesce("fixed", lit(True)) != flipped,
    }
    return (
        transitions.withColumn(
            "flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1
        )
        .withColumn(
            "fixed",
            _forward_fill(when(if_closed == if_open, if_closed != flipped), window),
        )
        .withColumns(cumulative)
        .drop("flipped", "fixed")
    )


def _row_no() -> Column:
    return col("first_row") + col("lines_so_far") - 1


def _forward_fill(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(window)


def _select_by_entry_state(prefix: str) -> Column:
    return when(col("entered_open"), col(f"{prefix}_if_open")).otherwise(
        col(f"{prefix}_if_closed")
    )

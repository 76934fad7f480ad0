"""Read external CSV files, parsing each file against its own header.

Spark's CSV reader applies one header to all files, cannot distinguish a missing field from an empty one, and reads
even a huge file in a single task in multiline mode. These files are therefore read as text. Regular files are split
into records without a shuffle, while large or compressed files are read line by line.
Both paths produce the same records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    transform,
    unix_micros,
    url_decode,
    when,
)

from gripewatch.functions import csv_text
from gripewatch.operators.columns import compute_once
from gripewatch.operators.joins import salted_join
from gripewatch.operators.numbering import NumberedRows, number_ranges, number_rows
from gripewatch.operators.small_tables import broadcast_if_small_bytes
from gripewatch.runtime.scratch import materialize
from gripewatch.sources.csv_splits import assemble_records, with_line_positions

LARGE_FILE_BYTES = 64 << 20
_FILES_PER_TASK = 2_000

# File extensions that Spark treats as compressed.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files at `path` without reading them, returning `file`, `file_name`, `size` and `modified`."""
    # Spark percent-encodes file names but leaves plus signs unescaped, so decoding would turn them into spaces.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    scan = spark.read.format("binaryFile").load(path)
    metadata = scan.select(
        _file_path(),
        name.alias("file_name"),
        col("length").alias("size"),
        _modification_time(),
    )
    return metadata.coalesce(spark.sparkContext.defaultParallelism)


def read_records(
    path: str, files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> NumberedRows:
    """Read the CSV records of `files`, a materialized subset of the `list_files` output for `path`.

    Each row has a `file_name`, a global `row_no` ordered by file name, the raw `record` text, the `whole` and
    `is_header` flags, and the `header` and `fields` arrays used by `field`. From an unclosed quote onwards, each
    line is returned as a separate record with `whole` set to false.
    """
    spark = files.sparkSession
    file_stats = files.agg(
        count("*"),
        F.sum("size"),
        F.sum(octet_length("file")),
        F.min("modified"),
        count_if(_is_large(col("file"), col("size"), large_file_bytes)),
    )
    n_files, n_bytes, path_bytes, min_modified, n_large = (
        value or 0 for value in file_stats.first()
    )
    file_paths = broadcast_if_small_bytes(files.select("file"), path_bytes)
    # Filtering on file size and modification time lets Spark prune files without opening them.
    is_large = _is_large(
        col("_metadata.file_name"), col("_metadata.file_size"), large_file_bytes
    )
    is_candidate = _modification_time() >= min_modified

    # By default Spark packs only a few dozen small files into a task, and each task then writes a small output file.
    n_partitions = max(
        n_bytes // LARGE_FILE_BYTES,
        n_files // _FILES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    texts = (
        spark.read.text(path, wholetext=True)
        .filter(is_candidate & ~is_large)
        .select(_file_path(), "value")
    )
    # Spark would push a semi join below the coalesce, repeating the join setup for every few dozen files.
    records = _records_from_texts(texts.coalesce(n_partitions).join(file_paths, "file"))
    if n_large:
        lines = with_line_positions(
            spark.read.text(path, lineSep="\n").filter(is_candidate & is_large)
        )
        records = records.unionByName(
            _records_from_lines(lines.join(file_paths, "file", "left_semi"))
        )

    records = materialize(records)
    counts = (
        records.groupBy("file")
        .agg(count("*").alias("n"))
        .join(files.select("file", "file_name"), "file")
    )
    offsets, total = number_ranges(counts, ["file"], "n")
    position_columns = {
        "row_no": col("row_no") + col("index"),
        "is_header": col("index") == 0,
    }
    numbered = salted_join(
        records, offsets, "file", sizes=offsets, spread_by="index"
    ).withColumns(position_columns)
    return NumberedRows(
        compute_once(numbered, "fields", csv_text.fields(col("record"))).drop(
            "file", "n", "index"
        ),
        total,
    )


def field(name: str, *, bare_is_null: bool = False) -> Column:
    """Return the named field of a `read_records` row, or null if it is missing from the header or the record.

    With `bare_is_null`, an empty unquoted field is also null.
    """
    raw_value = get("fields", array_position("header", name).cast("int") - 1)
    return csv_text.unquote(nullif(raw_value, lit("")) if bare_is_null else raw_value)


def _records_from_texts(texts: DataFrame) -> DataFrame:
    first_record = get("records", 0)
    record = col("record")
    parsed = compute_once(texts, "records", csv_text.records(col("value")))
    fragments = when(col("whole"), array(record)).otherwise(csv_text.lines(record))
    return (
        compute_once(
            parsed,
            "header",
            when(
                ~csv_text.has_unclosed_quote(first_record), _parse_header(first_record)
            ),
        )
        .select("file", "header", posexplode("records").alias("index", "record"))
        .withColumn("whole", ~csv_text.has_unclosed_quote(record))
        .select(
            "file",
            "header",
            "index",
            "whole",
            posexplode(fragments).alias("piece", "record"),
        )
        .select(
            "file",
            "header",
            (col("index") + col("piece")).cast("long").alias("index"),
            "record",
            "whole",
        )
    )


def _records_from_lines(lines: DataFrame) -> DataFrame:
    records, _ = number_rows(assemble_records(lines), ["line_no"])
    first_rows = records.groupBy("file").agg(
        F.min("row_no").alias("row_no"), count("*").alias("n")
    )
    headers = materialize(
        records.join(materialize(first_rows), ["file", "row_no"]).select(
            "file",
            "n",
            col("row_no").alias("header_no"),
            _parse_header(col("record")).alias("header"),
        )
    )
    return salted_join(
        records, headers, "file", sizes=headers, spread_by="row_no"
    ).select(
        "file",
        "header",
        (col("row_no") - col("header_no")).alias("index"),
        "record",
        "whole",
    )


def _is_large(name: Column, size: Column, large_file_bytes: int) -> Column:
    """Check whether a file exceeds the size threshold or is compressed, since its uncompressed size is unknown."""
    return (size > large_file_bytes) | name.rlike(_COMPRESSED_SUFFIX_PATTERN)


def _parse_header(header: Column) -> Column:
    return transform(csv_text.fields(header), csv_text.unquote)


def _file_path() -> Column:
    return col("_metadata.file_path").alias("file")


def _modification_time() -> Column:
    return unix_micros("_metadata.file_modification_time").alias("modified")

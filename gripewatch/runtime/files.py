"""Small-file I/O and directory listing on any file system Spark uses: HDFS, an object store or a mount."""

import re
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.sql import SparkSession

# Empty marker file that identifies a CSV export written by this library.
EXPORT_MARKER = "_gripewatch_export"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a PyArrow-compatible URI, for tasks that write files directly."""
    return re.sub(r"\As3a:", "s3:", full_uri(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, which resolves to the same location in any session."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def last_file_name(spark: SparkSession, glob: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    fs, pattern = _resolve(spark, glob)
    sorted_statuses = fs.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def names(spark: SparkSession, glob: str) -> list[str]:
    """List the names of files and directories that match a glob. Intended for small listings."""
    fs, pattern = _resolve(spark, glob)
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but Spark output, so a mistyped path cannot overwrite unrelated data."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_filter = _hadoop(spark).GlobFilter(
        f"{{part-*,_SUCCESS,_temporary,.*.crc,{EXPORT_MARKER}}}"
    )
    if len(fs.listStatus(hadoop_path)) > len(fs.listStatus(hadoop_path, output_filter)):
        raise FileExistsError(
            f"{path} holds something other than an earlier result and will not be replaced."
        )


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first file found at or under `path` that Spark would read as data, or None."""
    fs, hadoop_path = _resolve(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        file_path = listing.next().getPath()
        if (
            not file_path.getName().startswith(("_", "."))
            and file_path.getParent().getName() != "_spark_metadata"
        ):
            return file_path.getName()
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file in place. Faster than `publish`, but readers may see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file atomically. Raise if the file already exists, unless `replace` is set."""
    fs, hadoop_path = _resolve(spark, path)
    hadoop = _hadoop(spark)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    write(spark, temp_path.toString(), content)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, rename_options
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted on `close` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/transient-{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


class ManagedPaths:
    """Tracks the paths a component created during this run and restricts cleanup to those paths."""

    def __init__(self) -> None:
        self._paths: list[str] = []

    def note_made(self, path: str) -> None:
        """Register a path newly created by this run."""
        self._paths.append(path)

    def remove(self, spark: SparkSession, is_obsolete: Callable[[str], bool]) -> None:
        """Delete the registered paths that match `is_obsolete`."""
        for path in list(filter(is_obsolete, self._paths)):
            fs, hadoop_path = _resolve(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def _hadoop(spark: SparkSession) -> JavaPackage:
    return spark._jvm.org.apache.hadoop.fs


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop(spark).Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

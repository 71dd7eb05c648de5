"""File utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rentalscope.errors import (
    SPARK_EXCEPTIONS,
    InputError,
    MissingInputError,
    RentalScopeError,
)

# Spark's default input size per scan task (spark.sql.files.maxPartitionBytes).
_BYTES_PER_TASK = 128 * 1024 * 1024


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def sanitize_file_name(text: str) -> str:
    """Sanitize ``text`` for use in a file name, preventing path traversal."""
    return re.sub(r"[^\w-]", "_", text)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches ``pattern``, a glob or a literal path."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def require_exists(
    spark: SparkSession, location: str, description: str, hint: str = ""
) -> None:
    """Raise an error that includes ``description`` if ``location`` is missing or unreachable."""
    try:
        found = exists(spark, location)
    except SPARK_EXCEPTIONS as exc:
        raise InputError(f"The {description} at {location} cannot be reached.") from exc
    if not found:
        raise MissingInputError(f"No {description} at {location}. {hint}".strip())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match the glob ``pattern``."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    if not (statuses := fs.globStatus(path)):
        return []
    # Join the paths in the JVM to fetch them in one Py4J round trip instead of several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    location = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    location = create_temp_folder(spark, parent)
    try:
        yield location
    finally:
        fs, path = _get_filesystem_and_path(spark, location)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def is_small_input(df: DataFrame, num_tasks: int) -> bool:
    """Return whether ``df`` reads too few files and bytes to produce ``num_tasks`` scan tasks."""
    # Use the JVM array so that a large table's files are counted without transferring their names.
    paths = df._jdf.inputFiles()
    if not 0 < len(paths) < num_tasks:
        return False
    fs_paths = [
        _get_filesystem_and_path(df.sparkSession, unquote(path)) for path in paths
    ]
    total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in fs_paths)
    return total_bytes < num_tasks * _BYTES_PER_TASK


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON document as a single file, overwriting any existing file."""
    text = json.dumps(content, ensure_ascii=False, indent=2)
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically write a new JSON document, failing if ``location`` already exists."""
    folder, _, name = location.rpartition("/")
    temp_location = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_location, content)
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_location)[1], path
    ):
        raise RentalScopeError(
            f"Another writer has published {location} in the meantime."
        )


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a document written by ``write_json``."""
    return json.loads(read_bytes(spark, location))


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()

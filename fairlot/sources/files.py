"""File utilities for any file system available through the session's Hadoop configuration.

These functions never delete or overwrite data.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

# Matches the names generated by ``get_sequence_path``.
SEQUENCE_GLOB = "[0-9]" * 8


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_max_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest sequence number in ``folder``, or 0 if there is none. See ``get_sequence_path``."""
    fs, pattern = _locate(spark, f"{folder}/{SEQUENCE_GLOB}")
    matches = fs.globStatus(pattern)
    return int(matches[len(matches) - 1].getPath().getName()) if matches else 0


def get_sequence_path(folder: str, sequence_number: int) -> str:
    """Return the path for ``sequence_number`` in ``folder``, zero-padded so names sort numerically."""
    return f"{folder}/{sequence_number:08d}"


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first file found at or below ``path``, ignoring hidden and marker files."""
    fs, hadoop_path = _locate(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        name = file_iterator.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temp_path(path: str) -> str:
    """Return a unique sibling of ``path`` to write to before calling ``commit_temp_path``."""
    return f"{path}.draft-{uuid.uuid4().hex}"


def commit_temp_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename ``temp_path`` to ``path``. Raises ``FileExistsError`` if the target exists."""
    fs, target = _locate(spark, path)
    if fs.exists(target) or not fs.rename(_locate(spark, temp_path)[1], target):
        raise FileExistsError(f"another job has written {path}")


def create_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a temporary path, then rename it to ``path``. Raises ``FileExistsError`` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists; choose a new path")
    temp_path = make_temp_path(path.rstrip("/"))
    write(temp_path)
    commit_temp_path(spark, temp_path, path)


def create_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``create_atomically`` unless ``path`` already exists."""
    if not exists(spark, path):
        create_atomically(spark, path, write)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = make_temp_path(path)
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_temp_path(spark, temp_path, path)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files at or below ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"

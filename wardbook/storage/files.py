"""File utilities built on the Hadoop FileSystem that Spark resolves for each path."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN = re.compile(r"/(?!_SUCCESS$|\.[^/]*\.crc$)(_[^/=]*|\.[^/]*)$")


class FileEntry(NamedTuple):
    """The path of a file or directory and its size in bytes."""

    path: str
    size: int


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(filter(None, path_seq.mkString("\0").split("\0")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the entries matching a glob pattern, sorted by path."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sorted(
        FileEntry(match.getPath().toString(), match.getLen()) for match in matches
    )


def children(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Return the sorted paths of the direct children of the given directories, which must exist.

    Paths are passed from the JVM to Python as one string, which is much faster than one at a time.
    """
    if not folders:
        return []
    fs = _get_fs_and_path(spark, folders[0])[0]
    string_utils = _get_hadoop_class(spark, "util.StringUtils")
    hadoop_paths = string_utils.stringToPath(
        string_utils.split("\0".join(folders), "\0")
    )
    return _extract_paths(spark, fs.listStatus(hadoop_paths))


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the hidden files and directories at or under a glob pattern.

    Spark skips names that start with ``_`` or ``.``. Its own marker files are not listed.
    """
    hidden_paths, (fs, hadoop_path) = [], _get_fs_and_path(spark, pattern)
    while statuses := fs.globStatus(hadoop_path):
        hidden_paths += filter(_HIDDEN.search, _extract_paths(spark, statuses))
        hadoop_path = hadoop_path.suffix("/*")
    return sorted(hidden_paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of ``parent`` that is deleted when Spark exits."""
    path = f"{parent.rstrip('/')}/wardbook-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named subdirectory of ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

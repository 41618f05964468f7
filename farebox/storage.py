"""Metadata operations on any Hadoop-compatible file system. Row data is never read or written here."""

import io
import re
from collections.abc import Iterable
from typing import BinaryIO

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``uri``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a Hadoop glob pattern, sorted by path."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def glob_visible_paths(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """List paths matching any glob pattern, excluding names that start with ``_`` or ``.`` (markers, checksums)."""
    paths = {path for pattern in patterns for path in glob(spark, pattern)}
    return sorted(
        path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
    )


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI of a path, so that other processes resolve it to the same location."""
    file_system, path = resolve_hadoop_path(spark, uri)
    return file_system.makeQualified(path).toString()


def find_any_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary entry in a directory, or None if it is empty."""
    file_system, path = resolve_hadoop_path(spark, directory)
    entries = file_system.listStatus(path)
    return entries[0].getPath().toString() if entries else None


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file. Return an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    file_system, path = resolve_hadoop_path(spark, uri)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def open_binary_stream(spark: SparkSession, uri: str) -> BinaryIO:
    """Open a file as a buffered binary stream, intended for short reads such as a header."""
    file_system, path = resolve_hadoop_path(spark, uri)
    return io.BufferedReader(_HadoopStream(file_system.open(path)))


class _HadoopStream(io.RawIOBase):
    def __init__(self, stream: object) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self._stream.close()
        super().close()

"""Small-file I/O on any Hadoop-compatible file system. Existing files are never overwritten or deleted."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches any path component that Spark's readers may skip as a hidden or temporary file.
HIDDEN_PATH_PATTERN = r"(?<![^/])[._]|\._COPYING_(?![^/])"


class FileInfo(NamedTuple):
    """A file's fully qualified path, modification time in epoch milliseconds, and size in bytes."""

    path: str
    modified_millis: int
    length: int


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The directory's percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._new_path(self._root, name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        return self._read(self._new_path(self._root, name)).decode("utf-8")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.getFileStatus(self._root).isFile()

    def is_hidden(self) -> bool:
        """Return whether Spark's readers treat the final path component as hidden."""
        return bool(re.search(HIDDEN_PATH_PATTERN, self._root.getName()))

    def overlooked_files(self) -> Iterator[FileInfo]:
        """Recursively list the files Spark's readers may skip: empty files and files with a hidden path component."""
        pending_dirs = [(self._root, self.is_hidden())]
        while pending_dirs:
            directory, is_parent_hidden = pending_dirs.pop()
            for status in self._system.listStatus(directory):
                path = status.getPath()
                is_hidden = is_parent_hidden or re.search(
                    HIDDEN_PATH_PATTERN, path.getName()
                )
                if status.isDirectory():
                    pending_dirs.append((path, is_hidden))
                elif is_hidden or not status.getLen():
                    yield FileInfo(
                        path.toString(), status.getModificationTime(), status.getLen()
                    )

    def _read(self, path) -> bytes:
        stream = self._system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_copy(self, name: str, path: str) -> None:
        """Copy the file at `path` into this directory as `name`. The copy is streamed, so there is no size limit."""
        source = self._new_path(path)
        target = self._new_path(self._root, name)
        hadoop_conf = self._system.getConf()
        delete_source = overwrite = False
        source_fs = source.getFileSystem(hadoop_conf)
        self._hadoop.FileUtil.copy(
            source_fs,
            source,
            self._system,
            target,
            delete_source,
            overwrite,
            hadoop_conf,
        )

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_path, target = (
            self._new_path(self._root, file_name)
            for file_name in (f".{uuid.uuid4().hex}.draft", name)
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

"""File listing and small metadata file I/O via the Hadoop API, so any file system that Spark supports works."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class File:
    """A listed file. ``uri`` is its path as Spark reports it in ``_metadata.file_path``."""

    path: str
    uri: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]

    def folder_below(self, root: str) -> str:
        """Return the parent directory relative to a fully qualified ``root``."""
        return self.folder.removeprefix(root).lstrip("/")

    @property
    def hidden(self) -> bool:
        return is_hidden(self.name)

    def hidden_below(self, root: str) -> bool:
        """Return whether the file, or any directory between it and a fully qualified ``root``, is hidden."""
        return any(map(is_hidden, self.path.removeprefix(root).split("/")))


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources treat a file or directory with this name as internal and skip it."""
    return (
        (name.startswith("_") and "=" not in name)
        or name.startswith(".")
        or name.endswith("._COPYING_")
    )


def literal(path: str) -> str:
    """Escape a path so that Spark does not read it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def file(self, path: str) -> File:
        return self._describe(self._status(path))

    def files(self, folder: str) -> list[File]:
        """List the files in a directory non-recursively, sorted by name in binary order."""
        files = [
            self._describe(status)
            for status in self._fs.listStatus(self._path(folder))
            if status.isFile()
        ]
        return sorted(files, key=lambda file: file.name)

    def files_at(
        self, path: str, predicate: Callable[[File], bool] | None = None
    ) -> list[File]:
        """List the file at ``path`` or, for a directory, the files directly in it that match ``predicate``."""
        return (
            list(filter(predicate, self.files(path)))
            if self._status(path).isDirectory()
            else [self.file(path)]
        )

    def data_files(self, path: str) -> list[File]:
        """List the file at ``path`` or, for a directory, recursively list the files that Spark would read."""
        if not self._status(path).isDirectory():
            return [self.file(path)]
        root = self.qualified(path)
        return [
            file
            for folder in self.folders(root)
            for file in self.files(folder)
            if not file.hidden_below(root)
        ]

    def folders(self, root: str) -> list[str]:
        """List ``root`` and all of its subdirectories recursively."""
        statuses = self._fs.listStatus(self._path(root))
        children = sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )
        return [
            self.qualified(root),
            *(folder for child in children for folder in self.folders(child)),
        ]

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in a directory that match a glob pattern, in sorted order."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._path(f"{literal(folder)}/{pattern}"))
            or ()
        ]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._path(f"{literal(folder)}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._fs.rename(temp_path, self._path(path))

    def move(self, source: str, path: str) -> None:
        """Rename a file or directory to ``path``, which must not already exist."""
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(source), target):
            raise OSError(f"cannot move {source} to {path}")

    def copy_in(self, source: str, path: str) -> File:
        """Copy a file from any file system to a new path on this one."""
        source_path = self._path(source)
        source_fs = source_path.getFileSystem(self._settings)
        if source_fs.getUri().getScheme() == "file":
            # Bypass checksums: Hadoop cannot resolve the checksum file for a name that contains a colon.
            source_fs = source_fs.getRawFileSystem()
        self._hadoop.FileUtil.copy(
            source_fs,
            source_path,
            self._fs,
            self._path(path),
            False,
            False,
            self._settings,
        )
        return self.file(path)

    def has_false_suffix(self, path: str) -> bool:
        """Return whether a file has a compression extension but that codec cannot read its leading bytes."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        codec = codec_factory.getCodec(self._path(path))
        if codec is None:
            return False
        with closing(self._fs.open(self._path(path))) as stream:
            try:
                codec.createInputStream(stream).read()
            except Py4JJavaError:
                return True
        return False

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it on exit. Nothing else is ever deleted."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _status(self, path: str):
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        return self._fs.getFileStatus(self._path(path))

    def _describe(self, status) -> File:
        path = status.getPath().toString()
        return File(
            path,
            self._path(path).toUri().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

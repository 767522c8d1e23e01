"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

SINGLE_WRITER_KEY = "spark.offerhouse.singleWriter"
_NO_OVERWRITE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")


class UnsafeFileSystemError(RuntimeError):
    """Raised when the file system lacks the atomic create-if-absent that concurrent writers need."""


class HadoopPath:
    """A path on a Hadoop file system, with a minimal set of file operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def mount_target(self) -> HadoopPath | None:
        """Resolve the ViewFS mount target, or return None if the path is not within a single mount."""
        uri = self._fs.makeQualified(self._path).toUri()
        if uri.getScheme() != "viewfs":
            return None
        prefix = f"{uri.getPath().rstrip('/')}/"
        mounts = (
            point.getMountedOnPath().toUri().getPath()
            for point in self._fs.getMountPoints()
        )
        if any(mount.startswith(prefix) for mount in mounts):
            return None
        return HadoopPath(self._spark, self._fs.resolvePath(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under this directory that match ``pattern``."""
        matches = self._fs.globStatus((self / pattern)._path) or ()
        return [status.getPath().toString() for status in matches]

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def stamp(self) -> str:
        """Return a fingerprint of the path, size and modification time, for change detection."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        status = self._fs.getFileStatus(self._path)
        return f"{self}:{status.getLen()}:{status.getModificationTime()}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, failing if it already exists.

        With concurrent writers, exactly one succeeds. File systems without this guarantee are
        rejected unless single-writer mode is enabled on the session.
        """
        parent = self._path.getParent()
        self._fs.mkdirs(parent)
        parent_uri = self._fs.resolvePath(parent).toUri()
        temp_name = f".{uuid.uuid4().hex}.pending"
        if parent_uri.getScheme() == "file":
            _create_via_hard_link(
                Path(parent_uri.getPath(), temp_name), self._path.getName(), text
            )
            return
        is_single_writer = self._spark.conf.get(SINGLE_WRITER_KEY, "false") == "true"
        if (
            parent_uri.getScheme() not in _NO_OVERWRITE_RENAME_SCHEMES
            and not is_single_writer
        ):
            raise UnsafeFileSystemError(
                f"{parent_uri.getScheme()} cannot keep two writers apart:"
                f" run one job at a time and set {SINGLE_WRITER_KEY}=true"
            )
        temp_path = HadoopPath(self._spark, parent.toString()) / temp_name
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            raise FileExistsError(str(self))

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create a directory that is deleted when the context exits. Fail if it already exists."""
        self.make_temporary_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)


def _create_via_hard_link(temp_path: Path, name: str, text: str) -> None:
    """Atomically create a local file with a hard link, which, unlike a rename, never overwrites."""
    temp_path.write_bytes(text.encode())
    try:
        temp_path.with_name(name).hardlink_to(temp_path)
    finally:
        temp_path.unlink()


class CommitLog:
    """An append-only log of immutable JSON entries numbered from 1. Each number is written once."""

    def __init__(self, log_dir: HadoopPath):
        self.folder = log_dir

    def _entry(self, commit_no: int) -> HadoopPath:
        return self.folder / f"{commit_no:010d}.json"

    def last_number(self) -> int:
        """Return the latest commit number, or 0. Uses binary search, as numbers are contiguous."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def read(self, commit_no: int) -> dict:
        return json.loads(self._entry(commit_no).read_text()) if commit_no else {}

    def write(self, commit_no: int, entry: dict) -> None:
        self._entry(commit_no).create_text(json.dumps(entry))

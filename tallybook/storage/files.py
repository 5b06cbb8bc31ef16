"""List, rename and concatenate files on any storage that Spark can access.

Python tasks can only access the file systems that Arrow supports, where they perform all file operations directly.
On other file systems the driver lists and renames through the Hadoop API, as it does for every table that Spark reads
or writes, and file contents go through Spark's own readers and writers.
"""

import errno
import io
import os
import shutil
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cached_property

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

from tallybook.storage.paths import Address, parent_path

# Config key listing the URI schemes that Arrow can access on all executors, such as "file,hdfs,s3a".
ARROW_SCHEMES = "spark.tallybook.arrowSchemes"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_COPY_BUFFER_BYTES = 8 * 1024 * 1024

# Error codes indicating that the file system does not support copy offload (copy_file_range).
_COPY_OFFLOAD_UNSUPPORTED_ERRNOS = (
    errno.EXDEV,
    errno.ENOSYS,
    errno.EOPNOTSUPP,
    errno.EINVAL,
    errno.EPERM,
)


class Storage(ABC):
    """Abstract file system interface. All methods take fully qualified paths."""

    @abstractmethod
    def is_file(self, uri: str) -> bool: ...

    @abstractmethod
    def is_folder(self, uri: str) -> bool: ...

    @abstractmethod
    def entries(self, directory: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_directory)`` for each entry in ``directory``, or nothing if it does not exist."""

    @abstractmethod
    def write(self, uri: str, content: bytes = b"") -> None:
        """Write a small file, creating parent directories as needed."""

    @abstractmethod
    def make_folder(self, directory: str) -> None: ...

    @abstractmethod
    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the parents of ``target``. A file overwrites an existing file."""

    @abstractmethod
    def join(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` into a new file, ``target``, which must be in the same directory."""

    @abstractmethod
    def remove(self, directory: str) -> None:
        """Delete a directory created by this run, if it exists."""

    def exists(self, uri: str) -> bool:
        return self.is_folder(uri) or self.is_file(uri)

    def is_link(self, uri: str) -> bool:
        """Return True if ``uri`` is a symbolic link. Only mounted file systems expose these."""
        return False

    def names(self, directory: str) -> list[str]:
        return [name for name, _ in self.entries(directory)]

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique staging directory path under ``parent``. Readers ignore it, and it is deleted on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self.remove(staging_dir)


class ArrowStorage(Storage):
    """A file system that executor tasks access directly through Arrow."""

    def __init__(self, scheme: str, authority: str = ""):
        self._top = f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"

    def __getstate__(self) -> dict:
        # Don't pickle the cached connection: each executor connects with its own credentials.
        return {"_top": self._top}

    def open(self, uri: str) -> io.BufferedReader:
        return io.BufferedReader(self._filesystem.open_input_file(self._path(uri)))

    def is_file(self, uri: str) -> bool:
        return self._filesystem.get_file_info(self._path(uri)).type == FileType.File

    def is_folder(self, uri: str) -> bool:
        return (
            self._filesystem.get_file_info(self._path(uri)).type == FileType.Directory
        )

    def entries(self, directory: str) -> Iterator[tuple[str, bool]]:
        for entry in self._filesystem.get_file_info(
            FileSelector(self._path(directory), allow_not_found=True)
        ):
            if entry.type in (FileType.File, FileType.Directory):
                yield entry.base_name, not entry.is_file

    def write(self, uri: str, content: bytes = b"") -> None:
        self.make_folder(parent_path(uri))
        with self._filesystem.open_output_stream(
            self._path(uri), compression=None
        ) as file:
            file.write(content)

    def make_folder(self, directory: str) -> None:
        self._filesystem.create_dir(self._path(directory))

    def move(self, source: str, target: str) -> None:
        self.make_folder(parent_path(target))
        self._filesystem.move(self._path(source), self._path(target))

    def join(self, parts: Sequence[str], target: str) -> None:
        with self._filesystem.open_output_stream(
            self._path(target), compression=None
        ) as output:
            for part in parts:
                with self.open(part) as source:
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)

    def remove(self, directory: str) -> None:
        with suppress(FileNotFoundError):
            self._filesystem.delete_dir(self._path(directory))

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._top)

    @property
    def _filesystem(self) -> FileSystem:
        return self._connection[0]

    def _path(self, uri: str) -> str:
        return self._connection[1].rstrip("/") + Address.of(uri).path


class MountedStorage(ArrowStorage):
    """A file system that is mounted on every node."""

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return LocalFileSystem(), ""

    def is_link(self, uri: str) -> bool:
        return os.path.islink(self._path(uri))

    def entries(self, directory: str) -> Iterator[tuple[str, bool]]:
        """Yield entries lazily, so the directory can be arbitrarily large."""
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            self._path(directory)
        ) as listing:
            yield from (
                (entry.name, entry.is_dir())
                for entry in listing
                if entry.is_dir() or entry.is_file()
            )

    def join(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` using copy offload where supported, so a file server sends no data over the network."""
        if hasattr(os, "copy_file_range"):
            try:
                return self._join_in_place(parts, target)
            except OSError as error:
                if error.errno not in _COPY_OFFLOAD_UNSUPPORTED_ERRNOS:
                    raise
        return super().join(parts, target)

    def _join_in_place(self, parts: Sequence[str], target: str) -> None:
        with open(self._path(target), "wb") as output:
            for part in map(self._path, parts):
                with open(part, "rb") as source:
                    remaining = os.path.getsize(part)
                    while remaining and (
                        copied := os.copy_file_range(
                            source.fileno(), output.fileno(), remaining
                        )
                    ):
                        remaining -= copied
                if remaining:
                    raise OSError(
                        errno.EOPNOTSUPP, "the file system stopped copying", part
                    )


class HadoopStorage(Storage):
    """Any file system that Spark can access, using the session's Hadoop configuration. Usable only on the driver."""

    def __init__(self, spark: SparkSession, uri: str):
        self._gateway = spark.sparkContext._gateway
        hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._utilities = hadoop.fs.FileUtil
        self._rename = hadoop.fs.Options.Rename
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._filesystem = self._path(uri).getFileSystem(self._settings)

    def is_file(self, uri: str) -> bool:
        return self._filesystem.isFile(self._path(uri))

    def is_folder(self, uri: str) -> bool:
        return self._filesystem.isDirectory(self._path(uri))

    def entries(self, directory: str) -> Iterator[tuple[str, bool]]:
        """Yield entries using a paginated listing, where the file system supports it."""
        if self.is_folder(directory):
            listing = self._filesystem.listStatusIterator(self._path(directory))
            while listing.hasNext():
                entry = listing.next()
                yield entry.getPath().getName(), entry.isDirectory()

    def write(self, uri: str, content: bytes = b"") -> None:
        file = self._filesystem.create(self._path(uri))
        try:
            file.write(content)
        finally:
            file.close()

    def make_folder(self, directory: str) -> None:
        self._filesystem.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        self.make_folder(parent_path(target))
        options = self._gateway.new_array(self._rename, 1)
        options[0] = self._rename.OVERWRITE
        self._utilities.rename(
            self._filesystem, self._path(source), self._path(target), options
        )

    def copy(self, source: str, target: str) -> None:
        """Copy a file to any file system. The data streams through the driver, so use this only as a last resort."""
        source_path = self._path(source)
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(self._settings)
        self._utilities.copy(
            self._filesystem, source_path, target_fs, target_path, False, self._settings
        )

    def can_join(self, directory: str) -> bool:
        """Return True if ``directory`` supports the concat operation that :meth:`join` requires, as on HDFS."""
        return self._filesystem.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def join(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` by moving their blocks to the new file, so each part can be used only once."""
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.write(target)
        self._filesystem.concat(self._path(target), sources)

    def remove(self, directory: str) -> None:
        self._filesystem.delete(self._path(directory), True)


def get_storage(spark: SparkSession, uri: str) -> ArrowStorage | HadoopStorage:
    """Return the storage backend for a fully qualified path."""
    scheme, authority, _ = Address.of(uri)
    if scheme not in spark.conf.get(ARROW_SCHEMES, "file").split(","):
        return HadoopStorage(spark, uri)
    return (
        MountedStorage(scheme) if scheme == "file" else ArrowStorage(scheme, authority)
    )

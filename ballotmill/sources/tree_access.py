"""How a task lists, reads and writes the files of a folder tree, be it a shared mount or on HDFS, S3 or GCS."""

import errno
import logging
import os
import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs

from ballotmill.sources.filesystem import resolve_arrow_path

log = logging.getLogger(__name__)

# The folders in which a tree keeps its own tables. No walk enters them.
PACKED_FOLDER = "_packed"
DELIVERIES_FOLDER = f"{PACKED_FOLDER}/deliveries"
_INTERNAL_FOLDERS = {
    f"{PACKED_FOLDER}/_commits",
    f"{PACKED_FOLDER}/files",
    DELIVERIES_FOLDER,
}

# Errors that belong to one entry. Any other is one of the file system, and fails the task so that it is retried.
_SKIPPABLE_ERRNOS = {
    errno.ENOENT,
    errno.ENOTDIR,
    errno.ELOOP,
    errno.EACCES,
    errno.EPERM,
    errno.ENAMETOOLONG,
}
_ESCAPED_BYTE = re.compile(r"\\x([89a-f][0-9a-f])")

# Reasons why a file cannot be opened that no second try will change.
GONE = os.strerror(errno.ENOENT)
MISNAMED = "its name is not valid UTF-8"


class FileStatus(NamedTuple):
    """A file's time in microseconds and its size. `stamp` changes with every write, even one that keeps those."""

    modified_at: int
    size: int
    stamp: int = 0

    @property
    def written_ns(self) -> int:
        """When the file was last written. A mount knows this even if the writer has set an older time."""
        return self.stamp or 1000 * self.modified_at


class DirectoryEntry(NamedTuple):
    """A folder or a regular file. Its status may cost a request, and is None if the entry is gone by then."""

    path: str
    is_folder: bool
    status: Callable[[], FileStatus | None]


@contextmanager
def _skip_entry_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        if error.errno not in _SKIPPABLE_ERRNOS:
            raise
        if error.errno != errno.ENOENT:
            log.warning("passed over %r: %s", path, error.strerror)


def _stat_local_entry(entry: os.DirEntry) -> FileStatus | None:
    with _skip_entry_errors(entry.path):
        status = entry.stat()
        return FileStatus(
            status.st_mtime_ns // 1000, status.st_size, status.st_ctime_ns
        )


class FileTreeClient:
    """The files below `root`, by their relative paths. A byte of a name that is not UTF-8 is written as \\xNN."""

    def __init__(self, root: str):
        self.system, base = resolve_arrow_path(root)
        self.base = base.rstrip("/") + "/"
        self._is_mounted = isinstance(self.system, arrow_fs.LocalFileSystem)

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """What a folder holds; nothing if it is gone. A mounted folder is streamed, but Arrow can only list one whole.

        Links to files are followed. Links to folders, broken links, pipes and devices are passed over.
        """
        found = (
            self._mounted_entries(folder)
            if self._is_mounted
            else self._remote_entries(folder)
        )
        return (entry for entry in found if entry.path not in _INTERNAL_FOLDERS)

    def read(self, path: str) -> tuple[bytes | None, str | None]:
        """A file's bytes, or else the reason why it cannot be opened."""
        try:
            if not self._is_mounted:
                with self.system.open_input_stream(
                    self.base + path, compression=None
                ) as stream:
                    return stream.read(), None
            if posixpath.basename(place := self._on_disk(path)) != posixpath.basename(
                path
            ):
                return None, MISNAMED
            with open(place, "rb") as stream:
                return stream.read(), None
        except OSError as error:
            return None, os.strerror(error.errno) if error.errno else str(error)

    @contextmanager
    def creating(self, path: str) -> Iterator[pa.NativeFile]:
        """A stream for a file that appears whole when the block ends, so a lost task never leaves half of one."""
        draft = self._new_draft(path)
        with self.system.open_output_stream(draft, compression=None) as stream:
            yield stream
        self.system.move(draft, self.base + path)

    def place(self, path: str, content: bytes, modified_at: int | None = None) -> bool:
        """Write a file whole or not at all, on a mount with the given time. False if no file can have this path."""
        if not {"", ".", ".."}.isdisjoint(path.split("/")) or "\0" in path:
            return False
        try:
            draft = self._new_draft(path)
        except OSError:
            return False
        with self.system.open_output_stream(draft, compression=None) as stream:
            stream.write(content)
        if modified_at is not None and self._is_mounted:
            os.utime(draft, ns=(1000 * modified_at,) * 2)
        try:
            self.system.move(draft, self.base + path)
        except OSError:
            self.system.delete_file(draft)
            return False
        return True

    def _new_draft(self, path: str) -> str:
        folder = posixpath.dirname(self.base + path)
        self.system.create_dir(folder)
        return f"{folder}/.{uuid4().hex}.draft"

    def _on_disk(self, path: str) -> str:
        if "\\x" not in path or os.path.lexists(self.base + path):
            return self.base + path
        return self.base + _ESCAPED_BYTE.sub(
            lambda escaped: os.fsdecode(bytes.fromhex(escaped[1])), path
        )

    def _mounted_entries(self, folder: str) -> Iterator[DirectoryEntry]:
        with _skip_entry_errors(folder), os.scandir(self._on_disk(folder)) as entries:
            for entry in entries:
                path = posixpath.join(
                    folder, os.fsencode(entry.name).decode(errors="backslashreplace")
                )
                with _skip_entry_errors(path):
                    if (
                        is_folder := entry.is_dir(follow_symlinks=False)
                    ) or entry.is_file():
                        yield DirectoryEntry(
                            path, is_folder, partial(_stat_local_entry, entry)
                        )

    def _remote_entries(self, folder: str) -> Iterator[DirectoryEntry]:
        for entry in self.system.get_file_info(
            arrow_fs.FileSelector(self.base + folder, allow_not_found=True)
        ):
            status = partial(FileStatus, (entry.mtime_ns or 0) // 1000, entry.size or 0)
            yield DirectoryEntry(
                posixpath.join(folder, entry.base_name), not entry.is_file, status
            )

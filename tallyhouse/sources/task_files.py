"""Executor-side file access through Arrow, which supports shared disks, HDFS and object stores."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _list_mounted_files(path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield file names and sizes. As in Arrow, names are UTF-8 regardless of locale."""
    with os.scandir(path.encode()) as entries:
        for entry in entries:
            # A sender may rename a file while the folder is being listed.
            with suppress(FileNotFoundError):
                if os.path.isfile(entry):
                    yield entry.name.decode(), entry.stat().st_size


class TaskFolder:
    """A folder identified by a Hadoop-style path, with a scheme and no percent-encoding."""

    def __init__(self, path: str):
        scheme, _, rest = path.partition(":")
        uri = f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        self._system, self._path = FileSystem.from_uri(uri)

    def files(self) -> Iterator[tuple[str, int]]:
        """List file names and sizes, including the empty and hidden files that Spark skips.

        Arrow loads the full listing into memory, so mounted disks use ``os.scandir`` instead.
        """
        if isinstance(self._system, LocalFileSystem):
            return _list_mounted_files(self._path)
        entries = self._system.get_file_info(FileSelector(self._path))
        return ((entry.base_name, entry.size) for entry in entries if entry.is_file)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` once complete.

        This lets multiple attempts of a task safely write the same content concurrently.
        """
        temp_path = f"{self._path}/.{uuid4().hex}.tmp"
        with self._system.open_output_stream(
            temp_path, None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self._system.move(temp_path, f"{self._path}/{name}")

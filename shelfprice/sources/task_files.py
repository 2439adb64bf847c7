"""File I/O for Python tasks on executors, where Spark's Hadoop file systems are unavailable."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


class TaskFolder(NamedTuple):
    system: fs.FileSystem
    path: str
    drafts: str | None = None

    def holds(self, name: str) -> bool:
        return self.system.get_file_info(f"{self.path}/{name}").type == fs.FileType.File

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.system.open_input_file(f"{self.path}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file, then rename it, so ``name`` is never partially written."""
        temp_path = f"{self.drafts or self.path}/.{uuid.uuid4().hex}.part"
        if self.drafts is None:
            self.system.create_dir(self.path)
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.system.move(temp_path, f"{self.path}/{name}")

    def write(self, name: str, data: bytes) -> None:
        with self.create(name) as stream:
            stream.write(data)

    @contextmanager
    def for_many_files(self) -> Iterator["TaskFolder"]:
        """Stage writes in a unique hidden subfolder to avoid lock contention between tasks."""
        staging_dir = f"{self.path}/.{uuid.uuid4().hex}.parts"
        self.system.create_dir(staging_dir)
        try:
            yield self._replace(drafts=staging_dir)
        finally:
            self.system.delete_dir(staging_dir)


def open_folder(folder_uri: str) -> TaskFolder:
    """Open a ``file``, ``hdfs``, ``s3``, ``s3a`` or ``gs`` URI from ``Location.address``.

    A path without a scheme is rejected, because each executor would resolve it to its local disk.
    """
    if not re.match(r"[a-z][a-z0-9]+:", folder_uri):
        raise ValueError(f"{folder_uri} has no scheme")
    encoded_uri = quote(re.sub("^s3a:", "s3:", folder_uri), safe="/:@")
    return TaskFolder(*fs.FileSystem.from_uri(encoded_uri))

"""Path utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfprice.session import get_shared_dir


@dataclass(frozen=True)
class Location:
    """A file or folder path, for listings and small-file I/O. Tables use Spark's own I/O."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def address(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on executors."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def create_folder(self) -> None:
        """Create this folder, raising ``FileExistsError`` if it exists and is not empty."""
        if self.children():
            raise FileExistsError(f"{self.path} is not empty")
        fs, path = self._resolve()
        fs.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        if not fs.exists(path):
            raise FileNotFoundError(self.path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2) + "\n")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_job_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the location of ``path``, defaulting to a unique path in the shared directory."""
    if path is not None:
        return Location(spark, str(path))
    return Location(spark, get_shared_dir(spark)) / f"shelfprice-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary folder in the shared directory and delete it on exit."""
    folder = resolve_job_folder(spark, None)
    folder.create_folder()
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)

"""Writing and memory-mapping of binary files on executors, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from verdigrid.storage.files import Location

_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")


@dataclass(frozen=True)
class BinaryFolder:
    """A directory whose URI is resolved once on the driver and then used on executors."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "BinaryFolder":
        return cls(Location(spark, path).arrow_uri())

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open an output stream that commits its file atomically, so task failures and duplicate attempts are safe."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        # Object store uploads are atomic. On other file systems, write to a temporary file and rename it.
        temp_path = (
            None
            if filesystem.type_name in _OBJECT_STORE_TYPES
            else f"{root}/.{uuid.uuid4().hex}.draft"
        )
        if temp_path:
            filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path or f"{root}/{name}") as stream:
            yield stream
        if temp_path:
            filesystem.move(temp_path, f"{root}/{name}")

    def view(self, name: str, offset: int = 0, length: int | None = None) -> pa.Buffer:
        """Return a byte range of a file, memory-mapped on a locally mounted file system and fetched otherwise."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        path = f"{root}/{name}"
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(offset)
            return file.read_buffer(length)

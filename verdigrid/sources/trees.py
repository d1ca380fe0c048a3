"""Distributed listing and reading of directory trees, so that no single node has to hold the full listing.

As elsewhere in Spark, names that start with a dot or an underscore are hidden.
"""

import hashlib
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from verdigrid.functions.arrow import Record, flat_map_records
from verdigrid.functions.sql import aliased_exprs, union_all
from verdigrid.storage.files import Location
from verdigrid.storage.scratch import materialize_with_stats

# Approximate number of folders to list, or files to process, per task.
ENTRIES_PER_TASK = 500
# Minimum age at which a folder's mtime is trusted; coarse timestamps can hide changes made within the same tick.
SETTLED_SECONDS = 3

_ARROW_SCHEMES = ("file", "hdfs", "s3", "gs", "abfs", "abfss")
_LISTING_SCHEMA = "file_path STRING, modified_at TIMESTAMP, uri STRING, length BIGINT, is_folder BOOLEAN"
_IS_TEXT = "endswith(file_path, '.txt')"


@dataclass(frozen=True)
class Tree:
    """A directory tree under the URI ``root``."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Tree | None":
        """Return the tree at ``path``, or None if its file system is only supported by Spark's own readers."""
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"{path} doesn't exist")
        root = location.arrow_uri().rstrip("/")
        return cls(root) if root.split(":")[0] in _ARROW_SCHEMES else None

    def files(self, spark: SparkSession) -> DataFrame:
        """List all files under the root. See :meth:`files_below`."""
        return self.files_below(
            spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
        )

    def files_below(self, folders_df: DataFrame) -> DataFrame:
        """List the ``file_path`` and ``modified_at`` of all files, including empty ones, under the folders in ``file_path``.

        The traversal is breadth-first, with each level distributed across tasks. Text files and empty files have
        ``content``, which is fetched only for the rows that need it; other files have a ``uri`` and ``length``.
        """
        schema = StructType.fromDDL(_LISTING_SCHEMA)
        level_dfs = []
        file_count = 0
        pending_count = folders_df.count()
        while pending_count or not level_dfs:
            listing_df = flat_map_records(
                _repartition_entries(folders_df.select("file_path"), pending_count),
                self._describe,
                schema,
            )
            level = materialize_with_stats(listing_df, folders="count_if(is_folder)")
            folders_df = level.frame.where("is_folder")
            pending_count = level.facts["folders"] or 0
            level_dfs.append(level.frame.where("NOT is_folder"))
            file_count += level.rows - pending_count

        @F.arrow_udf("binary")
        def fetch(paths: pa.Array) -> pa.Array:
            return pa.array(
                [path and self._read(path) for path in paths.to_pylist()], pa.binary()
            )

        content = F.when(F.col("length") == 0, b"").otherwise(
            fetch(F.expr(f"IF({_IS_TEXT}, file_path, NULL)"))
        )
        uri = F.expr(f"IF(length = 0 OR {_IS_TEXT}, NULL, uri)")
        files_df = _repartition_entries(union_all(level_dfs), file_count)
        return files_df.select(
            "file_path",
            "modified_at",
            content.alias("content"),
            uri.alias("uri"),
            "length",
        )

    def changed_folders(self, spark: SparkSession) -> DataFrame:
        """Stream the ``file_path`` of each second-level folder when it is created or its entries change.

        Tasks list the top-level folders, and versions already emitted are deduplicated using streaming state. A
        replayed batch sees the tree as it is at replay time, so downstream processing must be idempotent.
        """
        spark.dataSource.register(_FolderVersionSource)
        versions_df = (
            spark.readStream.format(_FolderVersionSource.name())
            .option("root", self.root)
            .load()
        )
        return versions_df.dropDuplicates().select("file_path")

    def changed_files(self, spark: SparkSession, folder: str = "") -> DataFrame:
        """Stream each file at any depth under ``folder`` when it is created or modified.

        Files have a ``uri`` and ``length`` so that tasks can read byte ranges; only empty files have ``content``.
        As with :meth:`changed_folders`, downstream processing must be idempotent.
        """
        spark.dataSource.register(_FileVersionSource)
        versions_df = spark.readStream.format(_FileVersionSource.name()).load(
            root=self.root, folder=folder.strip("/")
        )
        content_and_uri = aliased_exprs(
            content="IF(length = 0, X'', NULL)", uri="IF(length = 0, NULL, uri)"
        )
        return versions_df.dropDuplicates().select(
            "file_path", "modified_at", *content_and_uri, "length"
        )

    def address(self, path: str) -> str:
        return f"{self.root}/{quote(path)}"

    def entries(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the root-relative path and file info of each direct child of ``folder``."""
        filesystem, base_path = self._opened
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}".rstrip("/"), allow_not_found=True)
        ):
            if not entry.base_name.startswith(
                (".", "_")
            ) and not entry.base_name.endswith("._COPYING_"):
                yield f"{folder}/{entry.base_name}".lstrip("/"), entry

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def _describe(self, folder: Record) -> Iterator[Record]:
        for path, entry in self.entries(folder["file_path"]):
            metadata = {
                "modified_at": entry.mtime,
                "length": entry.size,
                "is_folder": not entry.is_file,
            }
            yield {"file_path": path, "uri": self.address(path), **metadata}

    def _read(self, path: str) -> bytes:
        filesystem, base_path = self._opened
        with filesystem.open_input_file(f"{base_path}/{path}") as file:
            return file.read()


class _FolderVersionSource(DataSource):
    """Emits all second-level folders in every micro-batch, each with a ``version`` that changes with its entries."""

    @classmethod
    def name(cls) -> str:
        return "folder_versions"

    def schema(self) -> str:
        return "file_path STRING, version STRING"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options["root"], SETTLED_SECONDS)


class _FileVersionSource(DataSource):
    """Emits all files under a folder in every micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "file_versions"

    def schema(self) -> str:
        return "file_path STRING, modified_at TIMESTAMP, uri STRING, length BIGINT"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileStreamReader(self.options["root"], self.options["folder"])


class _PollingStreamReader(DataSourceStreamReader):
    """Base stream reader that uses poll timestamps as offsets."""

    def initialOffset(self) -> dict:
        return {"time": 0}

    def latestOffset(self) -> dict:
        return {"time": time.time()}


@dataclass
class _FileStreamReader(_PollingStreamReader):
    """Lists files, with one input partition for those directly in the folder and one per subfolder."""

    root: str
    folder: str

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        subfolders = [
            path
            for path, entry in Tree(self.root).entries(self.folder)
            if not entry.is_file
        ]
        return [InputPartition(path) for path in (self.folder, *subfolders)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        tree = Tree(self.root)
        pending_folders = [partition.value]
        while pending_folders:
            for path, entry in tree.entries(pending_folders.pop()):
                if entry.is_file:
                    yield path, entry.mtime, tree.address(path), entry.size
                elif partition.value != self.folder:
                    pending_folders.append(path)


@dataclass
class _FolderStreamReader(_PollingStreamReader):
    """Lists folder versions, with one input partition per top-level folder."""

    root: str
    settled_seconds: float

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        parents = [
            path for path, entry in Tree(self.root).entries("") if not entry.is_file
        ]
        return [
            InputPartition((parent, end["time"] - self.settled_seconds))
            for parent in parents
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str]]:
        tree, (parent, mtime_cutoff) = Tree(self.root), partition.value
        for path, entry in tree.entries(parent):
            if entry.is_file:
                continue
            if entry.mtime_ns and entry.mtime_ns < mtime_cutoff * 1e9:
                yield path, str(entry.mtime_ns)
            else:
                # The mtime is too recent or missing (as on object stores), so use a hash of the listing as the version.
                listing = sorted(
                    (name, child.size) for name, child in tree.entries(path)
                )
                yield path, hashlib.sha256(repr(listing).encode()).hexdigest()[:32]


def _repartition_entries(entries_df: DataFrame, entry_count: int) -> DataFrame:
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    return entries_df.repartition(
        max(entry_count // ENTRIES_PER_TASK, min(entry_count, parallelism), 1),
        "file_path",
    )

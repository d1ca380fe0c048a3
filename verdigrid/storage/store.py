"""A store of partitioned Parquet tables with atomic multi-table commits.

Each write goes to a new folder, ``<table>/write=<id>``, using the table's partitioning. A commit is a single
record, ``_commits/<n>.json``, that lists the active partition folders of every table. Tables are therefore
updated by whole partitions, as with Spark's dynamic partition overwrite, and a read is a plain scan. Unlike
dynamic overwrite, a commit swaps all its partitions atomically and never deletes files a reader may be scanning.

Creating, committing and listing a folder has a fixed cost regardless of its size. Commits with many partitions
therefore pack the small ones into shared files under ``<table>/packs/write=<id>/pack=<n>``, and the commit record
maps each pack to its partitions.

A store supports one writer at a time. On HDFS and on mounted file systems with hard links, the later of two
concurrent commits fails. On object stores the conflict is not detected, so the user must ensure a single writer.
"""

import hashlib
import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import groupby, takewhile
from operator import attrgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.skew import lookup_join
from verdigrid.session import defaults
from verdigrid.storage.files import Location
from verdigrid.storage.outputs import restore_empty_partition_values, write_parquet
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
    row_size_expr,
)

# The string values of a table's partition columns, or a prefix of them.
Partition = tuple[str, ...]

# If a commit expects more partitions than this, those under ``SMALL_BYTES`` are packed into shared files.
MANY_PARTITIONS = 256
SMALL_BYTES = 8 << 20
# Partitions whose tiles all have at most this many cells are packed separately, with more rows per row group.
_SMALL_ROW_CELLS = 1 << 12

# The partition value that Spark writes for a null or an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Write:
    """The output folder of one Spark write and its active ``subfolders``. ``whole`` is true if nothing was pruned.

    Small partitions may be stored in ``packs`` instead, which maps each pack number to its active partitions.
    """

    table: str
    name: str
    schema: str
    partition_by: list[str]
    row_cells: int | None
    subfolders: list[str] = field(default_factory=list)
    whole: bool = True
    packs: dict[str, list[list[str]]] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.table}/write={self.name}"

    @property
    def pack_folder(self) -> str:
        return f"{self.table}/packs/write={self.name}"

    @property
    def in_use(self) -> bool:
        return bool(self.subfolders or self.packs)

    @property
    def partitions(self) -> list[Partition]:
        return [
            *map(_parse_partition_values, self.subfolders),
            *(tuple(values) for pack in self.packs.values() for values in pack),
        ]

    def paths(self) -> list[str]:
        return (
            [self.folder]
            if self.whole
            else [f"{self.folder}/{path}" for path in self.subfolders]
        )

    def pack_paths(self) -> list[str]:
        return [f"{self.pack_folder}/pack={pack_id}" for pack_id in self.packs]

    def narrowed(self, partitions: Collection[Partition], inside: bool) -> "Write":
        """Return this write pruned to ``partitions`` if ``inside`` is true, or excluding them otherwise."""
        depths = set(map(len, partitions))
        if (0 in depths) if inside else not depths:
            return self

        def should_keep(values: Sequence[str]) -> bool:
            return (
                any(tuple(values[:depth]) in partitions for depth in depths) == inside
            )

        subfolders = [
            path
            for path in self.subfolders
            if should_keep(_parse_partition_values(path))
        ]
        packs = {
            pack_id: remaining
            for pack_id, pack in self.packs.items()
            if (remaining := list(filter(should_keep, pack)))
        }
        whole = self.whole and subfolders == self.subfolders and packs == self.packs
        return replace(self, subfolders=subfolders, packs=packs, whole=whole)


@dataclass
class CommitRecord:
    """A commit's name, the ``writes`` in the resulting snapshot, the writes it ``added`` and custom ``properties``."""

    step: str | None = None
    writes: list[Write] = field(default_factory=list)
    added: list[Write] = field(default_factory=list)
    properties: dict = field(default_factory=dict)


class Tables:
    """A snapshot of a store's tables, as defined by one commit record."""

    def __init__(self, spark: SparkSession, root: str, record: CommitRecord) -> None:
        self.spark = spark
        self.root = str(root)
        self._record = record

    def record(self) -> CommitRecord:
        return self._record

    @property
    def properties(self) -> dict:
        """Custom metadata carried forward between commits. It may be modified on a :class:`Draft`."""
        return self.record().properties

    def writes(self, table: str) -> list[Write]:
        return [write for write in self.record().writes if write.table == table]

    def partitions(self, table: str) -> set[Partition]:
        return {
            partition for write in self.writes(table) for partition in write.partitions
        }

    def partitions_for(self, table: str, rows: DataFrame) -> set[Partition]:
        """Return the partitions of an existing table that ``rows`` would be written to."""
        partition_expr = _partition_values_expr(self.writes(table)[-1].partition_by)
        with defaults(self.spark):
            return {
                tuple(row[0])
                for row in rows.selectExpr(partition_expr).distinct().collect()
            }

    def read(self, table: str, partitions: Collection[Partition] = ((),)) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Pruned folders are never listed."""
        if not (writes := self.writes(table)):
            raise FileNotFoundError(f"{self.root} has no table {table!r}")
        writes = [write.narrowed(partitions, inside=True) for write in writes]
        return self.scan([write for write in writes if write.in_use] or writes[-1:])

    def scan(self, writes: Iterable[Write]) -> DataFrame:
        dfs = []
        for schema, schema_writes in groupby(
            sorted(writes, key=attrgetter("schema")), attrgetter("schema")
        ):
            first, *others = schema_writes
            reader = self.spark.read.schema(f"{schema}, write STRING").option(
                "basePath", f"{self.root}/{first.table}"
            )
            with defaults(self.spark):
                df = reader.parquet(
                    *(
                        f"{self.root}/{path}"
                        for write in (first, *others)
                        for path in write.paths()
                    )
                )
            dfs.append(
                restore_empty_partition_values(df.drop("write"), first.partition_by)
            )
            for whole in (True, False):
                if packed_writes := [
                    write
                    for write in (first, *others)
                    if write.packs and write.whole == whole
                ]:
                    dfs.append(self._scan_packs(packed_writes))
        return union_all(dfs)

    def _scan_packs(self, writes: Sequence[Write]) -> DataFrame:
        """Read the active packed partitions of ``writes``, which must have the same schema and ``whole`` flag."""
        first = writes[0]
        paths = [
            f"{self.root}/{path}" for write in writes for path in write.pack_paths()
        ]
        reader = self.spark.read.schema(f"{first.schema}, write STRING, pack INT")
        with defaults(self.spark):
            df = reader.option("basePath", f"{self.root}/{first.table}/packs").parquet(
                *paths
            )
        if not first.whole:
            active_partitions = [
                [write.name, *values]
                for write in writes
                for pack in write.packs.values()
                for values in pack
            ]
            df = _filter_by_values(
                df, ["write", *first.partition_by], active_partitions, "left_semi"
            )
        return restore_empty_partition_values(
            df.drop("write", "pack"), first.partition_by
        )


class Store(Tables):
    """Reads the committed state of a store and starts new commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, CommitRecord())
        self._commits = 0

    def record(self) -> CommitRecord:
        """Return the latest commit, using exponential search so the cost is logarithmic in the history length."""
        num_commits, stride = self._commits, 1
        while stride:
            exists = self._location(num_commits + stride - 1).exists()
            num_commits, stride = (
                (num_commits + stride, stride * 2)
                if exists
                else (num_commits, stride // 2)
            )
        if num_commits > self._commits:
            self._commits, self._record = num_commits, self._load(num_commits - 1)
        return self._record

    def history(self) -> Iterator[CommitRecord]:
        """Iterate lazily over all commits, newest first."""
        self.record()
        return map(self._load, reversed(range(self._commits)))

    def steps(self) -> list[str | None]:
        """Return the names of all commits, oldest first."""
        return [record.step for record in self.history()][::-1]

    def latest_run(self, prefix: str) -> dict[str, CommitRecord]:
        """Return the latest commits keyed by name, stopping at the first whose name doesn't start with ``prefix``."""
        run_commits = takewhile(
            lambda record: (record.step or "").startswith(prefix), self.history()
        )
        return {record.step: record for record in run_commits}

    def version(self) -> str:
        """Return a short fingerprint that differs between stores and changes whenever a table changes."""
        return hashlib.sha256(repr(self.record().writes).encode()).hexdigest()[:16]

    def added(
        self, table: str, commits: Iterable[CommitRecord] | None = None
    ) -> DataFrame:
        """Return the rows that ``commits`` wrote to a table. Defaults to all commits, which reads a full log table."""
        writes = (
            write for record in commits or self.history() for write in record.added
        )
        return self.scan(write for write in writes if write.table == table)

    def superseded(self) -> list[str]:
        """Return the fully replaced folders, which are safe to delete once no reader uses an older snapshot."""

        def get_referenced_folders(record: CommitRecord) -> set[str]:
            partition_folders = {
                f"{self.root}/{write.folder}/{path}"
                for write in record.writes
                for path in write.subfolders
            }
            return partition_folders | {
                f"{self.root}/{path}"
                for write in record.writes
                for path in write.pack_paths()
            }

        return sorted(
            set().union(*map(get_referenced_folders, self.history()))
            - get_referenced_folders(self.record())
        )

    @contextmanager
    def commit(self, step: str | None = None) -> Iterator["Draft"]:
        """Stage changes and commit them atomically on exit. Nothing is committed if the block raises."""
        previous = self.record()
        record = CommitRecord(
            step, list(previous.writes), [], dict(previous.properties)
        )
        commit_id = self._commits
        yield Draft(self.spark, self.root, record)
        record_json = json.dumps(record, default=vars, separators=(",", ":"))
        self._location(commit_id).publish_text(record_json)
        self._commits, self._record = commit_id + 1, _parsed(record_json)

    def _location(self, commit_id: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{commit_id:08d}.json")

    def _load(self, commit_id: int) -> CommitRecord:
        return _parsed(self._location(commit_id).read_text())


class Draft(Tables):
    """An open transaction. Reads include its own uncommitted changes."""

    _packing = False

    def expect_partitions(self, count: int) -> None:
        """Set the expected partition count. Above ``MANY_PARTITIONS``, writes measure partitions and pack small ones."""
        self._packing = count > MANY_PARTITIONS

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        row_cells: int | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table and return a DataFrame that reads them back."""
        write = self._write(table, rows, partition_by, row_cells)
        # An empty write is only kept to preserve the table's schema until the next write provides it.
        self._record.writes = [
            existing
            for existing in self._record.writes
            if existing.table != table or existing.in_use
        ] + [write]
        return self.scan([write]).select(*rows.columns)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        row_cells: int | None = None,
        depth: int | None = None,
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and return a DataFrame that reads the new rows back.

        If ``depth`` is set, match on only that many leading partition columns. An unpartitioned table is
        overwritten in full.
        """
        written_df = self.append(table, rows, partition_by, row_cells)
        write = self._record.writes.pop()
        self.drop(table, {partition[:depth] for partition in write.partitions})
        self._record.writes.append(write)
        return written_df

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the partitions present in ``rows``."""
        merged_df = (
            self.with_others(table, checkpoint(rows), keys)
            if self.partitions(table)
            else rows
        )
        sorted_df = merged_df.hint("rebalance", *partition_by).sortWithinPartitions(
            *dict.fromkeys([*partition_by, *keys])
        )
        self.replace(table, sorted_df, partition_by)

    def with_others(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Union ``rows`` with the existing rows in the same partitions that have no match on ``keys``."""
        existing_df = self.read(table, self.partitions_for(table, rows))
        return union_all(
            [
                rows,
                _filter_by_keys(
                    existing_df,
                    materialize_with_stats(rows.select(*keys).distinct()),
                    "left_anti",
                ),
            ]
        )

    def delete(self, table: str, keys_df: DataFrame) -> set[Partition]:
        """Delete the rows that match ``keys_df`` on all of its columns and return the rewritten partitions."""
        if (
            not self.partitions(table)
            or not (
                delete_keys := materialize_with_stats(
                    keys_df.distinct(), ranged=keys_df.columns
                )
            ).rows
        ):
            return set()
        matched_df = _filter_by_keys(
            self.read(table).where(delete_keys.in_range), delete_keys, "left_semi"
        )
        if affected_partitions := self.partitions_for(table, matched_df):
            remaining_df = _filter_by_keys(
                self.read(table, affected_partitions), delete_keys, "left_anti"
            )
            last_write = self.writes(table)[-1]
            self.drop(table, affected_partitions)
            self.append(
                table, remaining_df, last_write.partition_by, last_write.row_cells
            )
        return affected_partitions

    def drop(self, table: str, partitions: Collection[Partition]) -> None:
        """Drop partitions from a table. This is a metadata-only operation."""
        writes = self._record.writes
        self._record.writes = [
            write.narrowed(partitions, inside=False) if write.table == table else write
            for write in writes
        ]

    def log(self, table: str, rows: DataFrame) -> None:
        """Write to an append-only log table. Later commits don't list these rows, so read them with :meth:`Store.added`."""
        self._write(table, rows, (), None)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        row_cells: int | None,
    ) -> Write:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
        write = Write(table, uuid.uuid4().hex, schema, list(partition_by), row_cells)
        if self._packing and partition_by:
            rows = self._pack_small(write, rows)
        write_parquet(rows, f"{self.root}/{write.folder}", partition_by, row_cells)
        write.subfolders.extend(
            Location(self.spark, f"{self.root}/{write.folder}").partition_folders(
                partition_by
            )
        )
        self._record.added.append(write)
        return write

    def _pack_small(self, write: Write, rows: DataFrame) -> DataFrame:
        """Write each task's small partitions to packs and return the remaining rows. Row order is preserved in both.

        A task's partitions with only narrow rows (at most ``_SMALL_ROW_CELLS`` cells) go to an even-numbered
        pack, and those with wide rows go to the following odd-numbered pack.
        """
        partition_by = write.partition_by
        staged_df = checkpoint(
            with_exprs(
                rows,
                pack="2 * spark_partition_id()",
                _place="monotonically_increasing_id()",
            )
        )
        array_cols = [
            name
            for name, dtype in rows.dtypes
            if dtype.startswith("array") and write.row_cells
        ]
        is_wide = (
            " OR ".join(f"size(`{name}`) > {_SMALL_ROW_CELLS}" for name in array_cols)
            or "false"
        )
        partition_stats_df = staged_df.groupBy(
            *aliased_exprs(_values=_partition_values_expr(partition_by))
        ).agg(
            *aliased_exprs(
                _size=f"sum({row_size_expr(rows)})",
                _wide=f"max(IF({is_wide}, 1, 0))",
                _packs="collect_set(pack)",
            )
        )
        # Aggregate on the executors so the driver collects only one row per pack, plus one for all large partitions.
        assignments_df = with_exprs(
            partition_stats_df,
            _pack=f"explode_outer(IF(_size < {SMALL_BYTES}, _packs, NULL))",
        )
        manifests_df = assignments_df.groupBy(F.expr("_pack + _wide")).agg(
            F.expr("to_json(sort_array(collect_list(_values)))")
        )
        with defaults(rows.sparkSession):
            partitions_by_pack = {
                pack_id: json.loads(manifest_json)
                for pack_id, manifest_json in manifests_df.collect()
            }
        large_partitions = partitions_by_pack.pop(None, [])
        write.packs.update(
            (str(pack_id), partitions_by_pack[pack_id])
            for pack_id in sorted(partitions_by_pack)
        )

        def write_packs(df: DataFrame, row_cells: int | None) -> None:
            sorted_df = df.sortWithinPartitions("pack", *partition_by, "_place").drop(
                "_place"
            )
            write_parquet(
                sorted_df,
                f"{self.root}/{write.pack_folder}",
                ["pack"],
                row_cells,
                add=True,
            )

        if wide_partitions := [
            values
            for pack_id, pack in partitions_by_pack.items()
            if pack_id % 2
            for values in pack
        ]:
            write_packs(
                with_exprs(
                    _filter_by_values(
                        staged_df, partition_by, wide_partitions, "left_semi"
                    ),
                    pack="pack + 1",
                ),
                write.row_cells,
            )
        if any(pack_id % 2 == 0 for pack_id in partitions_by_pack):
            narrow_df = (
                _filter_by_values(
                    staged_df,
                    partition_by,
                    large_partitions + wide_partitions,
                    "left_anti",
                )
                if large_partitions or wide_partitions
                else staged_df
            )
            write_packs(
                narrow_df, write.row_cells and min(write.row_cells, _SMALL_ROW_CELLS)
            )
        remaining_df = (
            _filter_by_values(staged_df, partition_by, large_partitions, "left_semi")
            if large_partitions
            else staged_df.limit(0)
        )
        return remaining_df.sortWithinPartitions(*partition_by, "_place").drop(
            "pack", "_place"
        )


def _parsed(record_json: str) -> CommitRecord:
    fields = json.loads(record_json)
    return CommitRecord(
        **fields
        | {
            name: [Write(**write) for write in fields[name]]
            for name in ("writes", "added")
        }
    )


def _parse_partition_values(path: str) -> Partition:
    values = (part.partition("=")[2] for part in path.split("/") if part)
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def _partition_values_expr(columns: Sequence[str]) -> str:
    values = ", ".join(f"coalesce(string({name}), '')" for name in columns)
    return f"array({values})"


def _filter_by_values(
    rows: DataFrame, columns: Sequence[str], values: list[list[str]], how: str
) -> DataFrame:
    """Semi or anti join ``rows`` with ``values`` on ``columns``. The values fit in a commit record, so broadcast them."""
    values_df = rows.sparkSession.createDataFrame(
        pa.table({"_listed": pa.array(values, pa.list_(pa.string()))})
    )
    return rows.join(
        F.broadcast(values_df),
        F.expr(f"{_partition_values_expr(columns)} = _listed"),
        how,
    )


def _filter_by_keys(rows: DataFrame, keys: MaterializedFrame, how: str) -> DataFrame:
    scalar_cols = [
        name for name, dtype in rows.dtypes if "<" not in dtype and dtype != "binary"
    ]
    return lookup_join(rows, keys, keys.frame.columns, scalar_cols, how).select(
        *rows.columns
    )

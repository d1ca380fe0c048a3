"""Helpers for reading and writing test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from verdigrid.definitions import get_job_sql, with_shared_relations
from verdigrid.sources.tables import SCHEMAS

BANDS = ("red", "green", "blue", "nir")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<INT>": pa.list_(pa.int32()),
}


def thorough_case(*values):
    """Return a parametrized test case that runs only with ``--thorough``."""
    return pytest.param(*values, marks=pytest.mark.thorough)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(timestamp: datetime) -> int:
    return round(timestamp.timestamp() * 1000)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


@dataclass(frozen=True)
class Tables:
    """A directory of input tables stored as Parquet files."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, **tables: Sequence[dict]) -> "Tables":
        """Write the given tables, plus an empty table for every other entry in ``SCHEMAS``."""
        for table in SCHEMAS:
            write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def defined(self, job: str) -> pa.Table:
        """Run a job's reference SQL in DuckDB and return the result."""
        return self._run(get_job_sql(job))

    def query(self, statement: str) -> pa.Table:
        return self._run(with_shared_relations(statement))

    def _run(self, statement: str) -> pa.Table:
        connection = duckdb.connect()
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{self.folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_scan_metrics(df: DataFrame, column: str) -> Counter:
    """Execute the query and return the total file and row counts of the Parquet scans that read ``column``."""

    def find_scans(plan) -> Iterator:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from find_scans(plan.executedPlan())
        elif name.endswith("QueryStage"):
            yield from find_scans(plan.plan())
        elif name.startswith("Scan parquet") and column in plan.schema().fieldNames():
            yield plan
        for index in range(plan.children().size()):
            yield from find_scans(plan.children().apply(index))

    df.collect()
    totals = Counter()
    for scan in find_scans(df._jdf.queryExecution().executedPlan()):
        get_metric = scan.metrics().apply
        totals.update(
            files=get_metric("numFiles").value(),
            rows=get_metric("numOutputRows").value(),
        )
    return totals


def write_tree(root: Path, files: dict[str, bytes]) -> Path:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    """Return the distance from ``quantile`` to the normalized rank range of ``estimate`` in ``values``."""
    return max(
        (values < estimate).mean() - quantile, quantile - (values <= estimate).mean(), 0
    )


def values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list):
        return (
            isinstance(actual, list)
            and len(actual) == len(expected)
            and (
                actual == expected
                or all(values_match(a, e, tolerance) for a, e in zip(actual, expected))
            )
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    key_columns: str,
    tolerance: float = 1e-8,
) -> None:
    """Assert that both sides have the same rows, matched on the unique key ``key_columns`` (space-separated)."""

    def index_by_key(rows: Iterable[dict]) -> dict:
        rows = list(rows)
        rows_by_key = {
            tuple(row[name] for name in key_columns.split()): row for row in rows
        }
        assert len(rows_by_key) == len(rows), "a key is repeated"
        return rows_by_key

    actual = index_by_key(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = index_by_key(expected)
    assert expected, "the comparison would be empty"
    extra = list(actual.keys() - expected.keys())
    missing = list(expected.keys() - actual.keys())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} lacking {missing[:3]}"
    for row_key, row in expected.items():
        assert list(actual[row_key]) == list(row)
        for name, value in row.items():
            is_match = values_match(actual[row_key][name], value, tolerance)
            assert (
                is_match
            ), f"{name} of {row_key}: {str(actual[row_key][name])[:200]} != {str(value)[:200]}"

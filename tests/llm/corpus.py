"""Synthetic text generators and helpers for the corpus operator tests."""

import os
import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row data content start slab site id line lines count key size weight node root draw tag sample term".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tas ü é ver on The and of 漢 sh".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  words",
        "nul\x00 and ▁ 🙂é",
        "a" * 700,
        "ab " * 300,
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def frame(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA, partitions: int = 3):
    """Build a DataFrame from null-padded rows, adding columns whose names collide with intermediate columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def get_sample_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def run_reference_sql(query: str) -> list[tuple]:
    """Run a reference query against the sample tables in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{get_sample_dir()}/{table}.parquet").create_view(
            table
        )
    return sorted(connection.sql(query).fetchall())


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )

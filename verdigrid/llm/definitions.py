"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

from importlib.resources import files

_SQL_DIR = files("verdigrid.llm") / "sql"

NEAR_DUPLICATE_CLASSES_SQL = (_SQL_DIR / "near_duplicate_classes.sql").read_text(
    "utf-8"
)
RANKED_COLLOCATIONS_SQL = (_SQL_DIR / "ranked_collocations.sql").read_text("utf-8")
INFILLING_DIGESTS_SQL = (_SQL_DIR / "infilling_digests.sql").read_text("utf-8")
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text("utf-8")

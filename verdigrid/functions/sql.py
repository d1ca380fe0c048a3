"""Helpers for writing DataFrame transformations with SQL expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Format a DOUBLE literal. A bare ``0.5`` is parsed as DECIMAL, which slows down expressions that use it."""
    return f"{float(value)!r}D"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, aliased by their keyword names."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_exprs(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_exprs_once(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Like :func:`with_exprs`, but each expression is evaluated exactly once per row.

    Catalyst inlines a projected expression into the filters and lambda bodies that reference it, which
    repeats a JSON parse or whole-tile transform for each reference. A generator acts as an optimization barrier.
    """
    passthrough_columns = [
        f"`{name}`" for name in frame.columns if name not in expressions
    ]
    fields = ", ".join(f"'{name}', {expr}" for name, expr in expressions.items())
    return frame.selectExpr(
        *passthrough_columns, f"inline(array(named_struct({fields})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def clamp(value: str, low: str | int, high: str | int) -> str:
    """Clamp ``value`` to the inclusive range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, r'(?U)^\\s+|\\s+$', '')"


def file_stem(filename: str) -> str:
    """Return ``filename`` without its extension."""
    return rf"regexp_replace({filename}, r'\.[^.]*\z', '')"

"""Lag and as-of join operations that avoid processing a key's entire history in one task.

Rows are first ordered within each key and hourly bucket. Only the rows at the first and last timestamp of each
bucket are then compared across buckets, so partition size is bounded by the time range rather than by the
number of timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs

_HOUR_BUCKET_EXPR = "floor(unix_seconds(instant) / 3600)"


def with_previous_values(
    series: DataFrame, keys: Sequence[str], /, **columns: str
) -> DataFrame:
    """Add one column per keyword with that expression's value in the previous row. Rows must be unique by key and ``instant``."""
    within_hour, across_hours = _build_partition_clauses(keys)
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    df = with_exprs(series, _hour=_HOUR_BUCKET_EXPR, _own=f"struct({struct_fields})")
    df = with_exprs(
        df,
        _near=f"lag(_own) OVER ({within_hour} ORDER BY instant)",
        _edge=_is_boundary_row_expr(within_hour),
    )
    df = with_exprs(
        df, _found=f"coalesce(_near, lag(_own) OVER ({across_hours} ORDER BY instant))"
    )
    return df.select(*series.columns, "_found.*")


def as_of_join(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], both_ways: bool = False
) -> DataFrame:
    """Add a ``before`` struct to each probe row: the latest event for its key at or before its ``instant``, if any.

    With ``both_ways``, also add ``after``, the earliest later event. Events must be unique by ``keys`` and
    ``instant``; probes need not be. The inputs are unioned and sorted rather than joined, so the work is linear in both.
    """
    within_hour, across_hours = _build_partition_clauses(keys)
    payload_fields = ", ".join(name for name in events.columns if name not in keys)
    events = events.select(
        *keys, "instant", *aliased_exprs(_event=f"struct({payload_fields})")
    )
    df = with_exprs(
        union_all([probes, events]), _hour=_HOUR_BUCKET_EXPR, _probe="_event IS NULL"
    )
    sort_orders = {"before": "instant, _probe"} | (
        {"after": "instant DESC, _probe DESC"} if both_ways else {}
    )

    def forward_fill_expr(column: str, partition_clause: str, order_by: str) -> str:
        return f"last({column}, true) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    match_exprs = {
        name: forward_fill_expr("_event", within_hour, order_by)
        for name, order_by in sort_orders.items()
    }
    df = with_exprs(df, _edge=_is_boundary_row_expr(within_hour), **match_exprs)
    for partition_clause in (across_hours, within_hour):
        df = with_exprs(
            df,
            **{
                name: forward_fill_expr(name, partition_clause, order_by)
                for name, order_by in sort_orders.items()
            },
        )
    return df.where("_probe").select(*probes.columns, *sort_orders)


def _build_partition_clauses(keys: Sequence[str]) -> tuple[str, str]:
    return (
        f"PARTITION BY {', '.join(keys)}, _hour",
        f"PARTITION BY {', '.join(keys)}, IF(_edge, NULL, _hour)",
    )


def _is_boundary_row_expr(partition_clause: str) -> str:
    # Compare by value rather than row position, so tied rows get the same result regardless of their order.
    return f"instant IN (min(instant) OVER ({partition_clause}), max(instant) OVER ({partition_clause}))"

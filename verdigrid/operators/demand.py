"""Demand metrics aggregated from viewers' tile requests."""

from pyspark.sql import DataFrame

from verdigrid.functions.dates import utc_day
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.skew import filter_by_keys
from verdigrid.tiles import POSITION_KEY, TileSet

# Identifies the requested tile. Requests without a time use ``time_ms`` 0, so that no key column is null.
REQUEST_KEY = (*POSITION_KEY, "timed", "time_ms")

# 2^14 HyperLogLog registers keep the standard error of a distinct count below one percent.
_SKETCH_BITS = 14


def get_stored_keys(spatial_tiles: TileSet, temporal_tiles: TileSet) -> DataFrame:
    """Return the distinct ``REQUEST_KEY`` values that have a stored tile."""
    temporal_keys = temporal_tiles.frame.selectExpr(
        *POSITION_KEY, "unix_millis(instant) AS time_ms"
    )
    return _with_timed_flag(
        union_all([temporal_keys, spatial_tiles.frame.select(*POSITION_KEY)])
    ).distinct()


def count_daily_requests(requests: DataFrame) -> DataFrame:
    """Count already deduplicated ``requests``, batch or streaming, per UTC ``request_day`` and ``REQUEST_KEY``."""
    dated_requests = with_exprs(
        _with_timed_flag(requests), request_day=utc_day("received_at")
    )
    return dated_requests.groupBy("request_day", *REQUEST_KEY).agg(
        *aliased_exprs(requests="count(*)")
    )


def with_stored_flag(counts: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add a ``stored`` flag to :func:`count_daily_requests` rows, true if the key is in :func:`get_stored_keys`."""
    matched_keys = with_exprs(
        filter_by_keys(stored_keys, counts, REQUEST_KEY, REQUEST_KEY), stored="true"
    )
    return counts.join(matched_keys, list(REQUEST_KEY), "left").fillna(
        {"stored": False}
    )


def aggregate_daily_demand(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`with_stored_flag` rows per day and position into total requests, timed requests and misses."""
    return counts.groupBy("request_day", *POSITION_KEY).agg(
        *aliased_exprs(
            requests="sum(requests)",
            timed_requests="sum(IF(timed, requests, 0))",
            misses="sum(IF(stored, 0, requests))",
        )
    )


def estimate_monthly_working_set(requests: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct tile counts, monthly and cumulative, per UTC month."""
    # Hash as JSON so that a null time differs from every number and the layer name is delimited from the numeric fields.
    tile_hash = f"xxhash64(to_json(struct({', '.join(POSITION_KEY)}, time_ms)))"
    month = f"trunc({utc_day('received_at')}, 'month')"
    deduplicated = requests.select(
        "request_id", *aliased_exprs(month_start=month, tile=tile_hash)
    ).distinct()
    monthly = deduplicated.groupBy("month_start").agg(
        *aliased_exprs(
            requests="count(*)", sketch=f"hll_sketch_agg(tile, {_SKETCH_BITS})"
        )
    )
    # The unpartitioned window is cheap because there is only one small sketch per month.
    cumulative = (
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month_start))"
    )
    return monthly.select(
        "month_start",
        "requests",
        *aliased_exprs(tiles="hll_sketch_estimate(sketch)", tiles_so_far=cumulative),
    )


def _with_timed_flag(df: DataFrame) -> DataFrame:
    return with_exprs(df, timed="time_ms IS NOT NULL", time_ms="coalesce(time_ms, 0)")

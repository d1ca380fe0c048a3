"""Fills gaps in a space-time NDVI cube by interpolating each cell between its observations.

Each task fills one tile position over one *span* of consecutive timestamps. A level's timestamps (its
``calendar``) normally fit in a single span. Longer calendars are split, and each span is given *anchors*:
every cell's nearest observation before and after the span. Gaps of any length can therefore be
interpolated without collecting a full time series in one task.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.operators.algebra import compute_ndvi_tiles
from verdigrid.operators.merge import merge_histories
from verdigrid.operators.skew import SkewedKeys, lookup_join
from verdigrid.storage.scratch import checkpoint, materialize_with_stats
from verdigrid.tiles import LEVEL_KEY, POSITION_KEY, TileSet, cells_to_tiles

_SPAN_KEY = (*POSITION_KEY, "span")
_ANCHOR_COLUMNS = ("before_at", "before_ndvi", "after_at", "after_ndvi")


def fill_ndvi_gaps(tiles: TileSet) -> TileSet:
    """Return an ``ndvi`` tile for every stored position of a level at every timestamp of that level.

    No-data values are linearly interpolated in time where the cell has both an earlier and a later observation.
    ``observed`` and ``filled`` count the observed and interpolated values.
    """
    ndvi_tiles = compute_ndvi_tiles(
        merge_histories(tiles.select_bands("red", "nir"))[0]
    )
    observations = with_exprs(ndvi_tiles.frame, at="unix_micros(instant)")
    timestamps = tiles.frame.selectExpr(
        *LEVEL_KEY, "unix_micros(instant) AS at"
    ).distinct()
    if skewed_levels := SkewedKeys.of(timestamps, LEVEL_KEY, tiles.stack_limit):
        spans = _build_anchored_spans(
            ndvi_tiles.with_frame(observations), timestamps, skewed_levels
        )
    else:
        calendars = timestamps.groupBy(*LEVEL_KEY).agg(
            *aliased_exprs(calendar="sort_array(collect_list(at))")
        )
        spans = lookup_join(
            _stack_passes(observations, POSITION_KEY), calendars, LEVEL_KEY, ["x", "y"]
        )

    cells_per_tile = tiles.tile_cells
    schema = derive_schema(
        spans, POSITION_KEY, "at BIGINT, ndvi ARRAY<DOUBLE>, observed INT, filled INT"
    )
    filled_df = flat_map_records(
        spans, lambda span: _interpolate_span(span, cells_per_tile), schema
    )
    return ndvi_tiles.with_frame(
        filled_df.selectExpr(
            *POSITION_KEY,
            "timestamp_micros(at) AS instant",
            "ndvi",
            "observed",
            "filled",
        )
    )


def _stack_passes(observations: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    stacks = observations.groupBy(*keys).agg(
        *aliased_exprs(stack="collect_list(struct(at, ndvi))")
    )
    return stacks.selectExpr(
        *keys, "stack.at AS seen_at", "flatten(stack.ndvi) AS seen"
    )


def _build_anchored_spans(
    ndvi_tiles: TileSet, timestamps: DataFrame, skewed_levels: SkewedKeys
) -> DataFrame:
    """Return every span, including empty ones, with its stacked observations, calendar and anchors."""
    # After a global sort, row IDs increase with time, so integer division yields ordered spans of bounded length.
    sorted_timestamps = skewed_levels.members(timestamps).orderBy(*LEVEL_KEY, "at")
    span_ids = with_exprs(
        sorted_timestamps,
        span=f"monotonically_increasing_id() div {ndvi_tiles.stack_limit}",
    )
    span_ids = materialize_with_stats(
        span_ids.unionByName(with_exprs(skewed_levels.others(timestamps), span="0L"))
    )
    calendars = span_ids.frame.groupBy(*LEVEL_KEY, "span").agg(
        *aliased_exprs(calendar="sort_array(collect_list(at))")
    )
    observations = checkpoint(
        lookup_join(ndvi_tiles.frame, span_ids, [*LEVEL_KEY, "at"], ["x", "y"])
    )
    spans = lookup_join(
        observations.select(*POSITION_KEY).distinct(), calendars, LEVEL_KEY, ["x", "y"]
    )

    observed_cells = (
        ndvi_tiles.with_frame(skewed_levels.members(observations))
        .cells()
        .where("ndvi IS NOT NULL")
    )
    all_cells = skewed_levels.members(spans).selectExpr(
        *_SPAN_KEY, f"explode(sequence(0, {ndvi_tiles.tile_cells - 1})) AS pos"
    )
    endpoints = observed_cells.unionByName(all_cells, allowMissingColumns=True).groupBy(
        *_SPAN_KEY, "pos"
    )
    endpoints = endpoints.agg(
        *aliased_exprs(
            before_at="max(at)",
            before_ndvi="max_by(ndvi, at)",
            after_at="min(at)",
            after_ndvi="min_by(ndvi, at)",
        )
    )
    anchor_exprs = {
        name: f"""last({name}, true) OVER (
            PARTITION BY {", ".join(POSITION_KEY)}, pos ORDER BY span {"ASC" if name.startswith("before") else "DESC"}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        for name in _ANCHOR_COLUMNS
    }
    anchors = cells_to_tiles(
        with_exprs(endpoints, **anchor_exprs),
        _SPAN_KEY,
        ndvi_tiles.layout,
        _ANCHOR_COLUMNS,
    ).frame
    stacked = spans.join(
        _stack_passes(observations, _SPAN_KEY).hint("merge"), list(_SPAN_KEY), "left"
    )
    return stacked.join(anchors.hint("merge"), list(_SPAN_KEY), "left")


def _interpolate_span(span: Record, cells_per_tile: int) -> Iterator[Record]:
    timestamps = span["calendar"]
    # One row per timestamp, plus a first and last row for the nearest observations outside the span.
    values, times = np.full((2, len(timestamps) + 2, cells_per_tile), np.nan)
    times[1:-1] = timestamps[:, None]
    if span["seen"] is not None:
        values[1 + np.searchsorted(timestamps, span["seen_at"])] = span["seen"].reshape(
            -1, cells_per_tile
        )
    if span.get("before_at") is not None:
        times[0], values[0], times[-1], values[-1] = (
            span[name] for name in _ANCHOR_COLUMNS
        )

    is_observed = ~np.isnan(values)
    row_indices = np.arange(len(values))[:, None]
    gap_rows, gap_cells = np.nonzero(~is_observed)
    prev_idx = (
        np.maximum.accumulate(np.where(is_observed, row_indices, 0))[
            gap_rows, gap_cells
        ],
        gap_cells,
    )
    next_idx = (
        np.minimum.accumulate(
            np.where(is_observed, row_indices, row_indices[-1])[::-1]
        )[::-1][gap_rows, gap_cells],
        gap_cells,
    )
    with np.errstate(invalid="ignore"):
        weights = (times[gap_rows, gap_cells] - times[prev_idx]) / (
            times[next_idx] - times[prev_idx]
        )
    values[gap_rows, gap_cells] = (
        values[prev_idx] + (values[next_idx] - values[prev_idx]) * weights
    )

    observed_counts = is_observed[1:-1].sum(axis=1)
    filled_counts = (~np.isnan(values[1:-1])).sum(axis=1) - observed_counts
    position = {name: span[name] for name in POSITION_KEY}
    for tile in zip(
        timestamps.tolist(),
        values[1:-1],
        observed_counts.tolist(),
        filled_counts.tolist(),
    ):
        yield position | dict(zip(("at", "ndvi", "observed", "filled"), tile))

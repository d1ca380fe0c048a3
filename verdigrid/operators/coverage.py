"""Area-weighted overlay of polygons on tiles: each cell is weighted by its exact coverage fraction.

Unlike the cell-centre rule, this handles polygons of any size, including those smaller than a cell. The interior
is defined as in :mod:`verdigrid.operators.cover`. Edges are partitioned by the tile rows they span, so a large
polygon is distributed across many tasks and no task needs its whole outline.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.areas import Coverage
from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.cells import (
    VEGETATION_CLASSES,
    ndvi_percent,
    classify_vegetation,
)
from verdigrid.functions.sql import aliased_exprs, with_exprs, with_exprs_once
from verdigrid.layout import world_cell_exprs
from verdigrid.operators.cover import (
    KeyIndex,
    join_tiles,
    find_tiles_in_boxes,
    with_edges,
    with_tile_box,
)
from verdigrid.storage.scratch import checkpoint
from verdigrid.tiles import LEVEL_KEY, TileSet

_HECTARES_PER_KM2 = 100


@dataclass(frozen=True)
class PolygonOverlay:
    """An overlay of polygons, keyed by the ``identity`` columns, on every level of a tile set.

    ``covered`` has one merged tile per overlapping polygon-tile pair. Coverage is run-length encoded: ``shares[i]``
    is the fraction for cells in ``[bounds[i], bounds[i + 1])``. ``rows`` has each polygon's total ``share`` per
    world cell row ``gy``, including cells that are not stored, at each ``zoom`` where its bounding box has a tile.
    """

    identity: list[str]
    covered: TileSet
    rows: DataFrame

    @classmethod
    def of(cls, polygons: DataFrame, tiles: TileSet) -> Self:
        polygons = checkpoint(polygons)
        index = KeyIndex.of(tiles)
        tile_size = tiles.layout.tile_size
        polygon_key = polygons.drop("ring").columns
        strip_key = [*polygon_key, "zoom", "y"]
        candidates = checkpoint(find_tiles_in_boxes(polygons, index).distinct())

        outlines = polygons.join(
            candidates.select(*polygon_key, "zoom").distinct(), polygon_key
        )
        edges = with_edges(with_tile_box(outlines, tiles.layout, tile_size)).selectExpr(
            *polygon_key, "zoom", "inline(edges)"
        )
        spanned_rows = f"explode(sequence(int(floor(y0 / {tile_size})), int(ceil(y1 / {tile_size})) - 1))"
        strips = with_exprs(edges.where("y0 < y1"), y=spanned_rows).groupBy(*strip_key)
        strips = strips.agg(
            *aliased_exprs(
                edges="flatten(sort_array(collect_list(array(x0, y0, x1, y1))))"
            )
        )
        strips = strips.join(
            candidates.groupBy(*strip_key).agg(*aliased_exprs(stored="collect_set(x)")),
            strip_key,
            "left",
        )
        schema = derive_schema(
            strips, strip_key, "x INT, bounds ARRAY<INT>, shares ARRAY<DOUBLE>"
        )
        coverage = checkpoint(
            flat_map_records(
                strips, lambda row: _compute_band_coverage(row, tile_size), schema
            )
        )

        rows = coverage.where("x IS NULL").selectExpr(
            *strip_key, "posexplode(shares) AS (row, share)"
        )
        rows = rows.selectExpr(
            *polygon_key, "zoom", f"y * {tile_size}L + row AS gy", "share"
        )
        return cls(
            polygon_key,
            join_tiles(
                coverage.join(candidates, [*strip_key, "x"]),
                tiles,
                polygon_key,
                index.depth,
            ),
            rows,
        )

    def cells(self) -> DataFrame:
        """Return one row per polygon and stored cell with a positive ``share``, with the merged value of every band."""
        runs = self.covered.frame.selectExpr(
            "*", "posexplode(shares) AS (run, share)"
        ).where("share > 0")
        cells = with_exprs(
            runs, pos="explode(sequence(bounds[run], bounds[run + 1] - 1))"
        )
        band_exprs = {band: self.covered.cell(band) for band in self.covered.bands}
        return with_exprs(cells, **band_exprs).drop("bounds", "shares", "run")

    def masked(self) -> TileSet:
        """Return the tiles with uncovered cells set to no-data and per-cell coverage fractions in ``shares``."""
        tiles = self.covered.padded()
        cell_shares = "flatten(transform(shares, (share, i) -> array_repeat(share, bounds[i + 1] - bounds[i])))"
        masked_bands = {
            band: f"zip_with({band}, shares, (value, share) -> IF(share > 0, value, NULL))"
            for band in tiles.bands
        }
        df = with_exprs_once(tiles.frame, shares=cell_shares).drop("bounds")
        df = with_exprs(
            df, inside_cells="size(filter(shares, share -> share > 0))", **masked_bands
        )
        return tiles.with_frame(df, bands=(*tiles.bands, "shares"))


def compute_acreage(
    polygons: DataFrame, tiles: TileSet, class_edges: Sequence[float]
) -> DataFrame:
    """Compute total hectares, hectares per vegetation class and ``mean`` for each polygon and level it overlaps.

    ``mean`` is the mean of NDVI times 100 over valid cells, weighted by the polygon's ground area in each cell.
    """
    overlay = PolygonOverlay.of(polygons, tiles.select_bands("red", "nir"))
    layout = tiles.layout
    hectares = f"share * {_HECTARES_PER_KM2} * {layout.cell_km2('gy')}"
    total_areas = overlay.rows.groupBy(*overlay.identity, "zoom").agg(
        *aliased_exprs(field_ha=f"sum({hectares})")
    )
    cells = with_exprs(
        overlay.cells(),
        gy=world_cell_exprs(layout)["gy"],
        value=ndvi_percent("red", "nir"),
    )
    cells = with_exprs(
        cells, part=hectares, vegetation=classify_vegetation("value", class_edges)
    )
    class_areas = {
        f"{name}_ha": f"sum(IF(vegetation = '{name}', part, 0))"
        for name in VEGETATION_CLASSES
    }
    weighted_mean = "try_divide(sum(part * value), sum(IF(value IS NULL, NULL, part)))"
    level_stats = cells.groupBy(*overlay.identity, *LEVEL_KEY).agg(
        *aliased_exprs(**class_areas, mean=weighted_mean)
    )
    joined = level_stats.join(total_areas, [*overlay.identity, "zoom"])
    return joined.select(
        *overlay.identity, *LEVEL_KEY, "field_ha", *class_areas, "mean"
    )


def _compute_band_coverage(strip: Record, tile_size: int) -> Iterator[Record]:
    """For one row of tiles, yield a totals record with null ``x``, then run-length encoded coverage per covered stored tile."""
    coverage = Coverage.of(
        strip["edges"].reshape(-1, 4) - np.array([0, 1, 0, 1]) * strip["y"] * tile_size,
        tile_size,
    )
    yield strip | {"x": None, "bounds": None, "shares": coverage.row_totals()}
    for x in [] if strip["stored"] is None else strip["stored"].tolist():
        if (shares := coverage.window(x * tile_size, tile_size).ravel()).any():
            bounds = np.flatnonzero(np.diff(shares, prepend=-1, append=-1))
            yield strip | {"x": x, "bounds": bounds, "shares": shares[bounds[:-1]]}

"""TileSet, the DataFrame wrapper that operators accept and return."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from verdigrid.functions.cells import any_valid, slice_band
from verdigrid.functions.sql import aliased_exprs, with_exprs, with_exprs_once
from verdigrid.layout import Layout, world_cell_exprs

BANDS = ("red", "green", "blue", "nir")
LEVEL_KEY = ("layer", "zoom")
POSITION_KEY = (*LEVEL_KEY, "x", "y")
WINDOW_COLUMNS = ("col0", "row0", "cols", "rows")

# Georeferencing columns for a north-up raster with square cells.
RASTER_COLUMNS = ("epsg", "xmin", "ymax", "cell_size", "n_cols", "n_rows")

# Maximum number of cells per band that an operator collects into one row.
STACK_CELLS = 1 << 20


@dataclass(frozen=True)
class TileSet:
    """A DataFrame of tiles with its layout and band metadata.

    Each row has ``layer``, ``zoom``, ``x``, ``y``, an ``instant`` if the layer is timed, and one array
    column per band that stores the cells in row-major order, with null for no-data.

    ``precedence`` names the column that orders tiles with duplicate keys, ascending; it is None once
    keys are unique. *Cropped* tiles also have ``col0``, ``row0``, ``cols`` and ``rows``, and store only
    that window, which saves space for the sparse tiles at scene edges and low zoom levels.

    Tiles read directly from a catalog carry its ``prefix_shift``: the number of low bits dropped from the Z-index
    to form ``z_prefix``. Filters on ``z_prefix`` prune partitions and filters on ``z_index`` skip row groups, even
    if those columns are no longer selected.
    """

    frame: DataFrame
    layout: Layout
    bands: tuple[str, ...] = BANDS
    precedence: str | None = None
    prefix_shift: int | None = None

    @property
    def timed(self) -> bool:
        return "instant" in self.frame.columns

    @property
    def kind(self) -> str:
        return "timed" if self.timed else "spatial"

    @property
    def cropped(self) -> bool:
        return "col0" in self.frame.columns

    @property
    def keys(self) -> list[str]:
        return [*POSITION_KEY, "instant"] if self.timed else list(POSITION_KEY)

    @property
    def labels(self) -> list[str]:
        """Names of all non-band columns."""
        return [name for name in self.frame.columns if name not in self.bands]

    @property
    def tile_cells(self) -> int:
        return self.layout.tile_size**2

    @property
    def stack_limit(self) -> int:
        """Maximum number of tiles to collect into one row."""
        return max(STACK_CELLS // self.tile_cells, 2)

    def cell_type(self, band: str) -> str:
        return self.frame.schema[band].dataType.elementType.simpleString()

    def with_frame(self, df: DataFrame, **changes) -> Self:
        return replace(self, frame=df, prefix_shift=None, **changes)

    def where(self, condition: Column | str) -> Self:
        return replace(self, frame=self.frame.where(condition))

    def select_bands(self, *bands: str) -> Self:
        """Select bands in the given order; column pruning skips the others when reading Parquet."""
        if unknown_bands := set(bands) - set(self.bands):
            raise ValueError(
                f"The tiles have the bands {list(self.bands)}, but not {sorted(unknown_bands)}"
            )
        return replace(self, frame=self.frame.select(*self.labels, *bands), bands=bands)

    def derive(self, **bands: str) -> Self:
        """Replace the bands with new ones, defined as SQL array expressions over the existing bands."""
        return self.with_frame(
            with_exprs_once(self.frame, **bands).select(*self.labels, *bands),
            bands=tuple(bands),
        )

    def convert(self, cell_type: str) -> Self:
        """Cast the cells of every band to ``cell_type``."""
        cast_exprs = {
            band: f"cast({band} AS ARRAY<{cell_type}>)" for band in self.bands
        }
        return self.with_frame(with_exprs(self.frame, **cast_exprs))

    def windowed(self) -> Self:
        """Return the tiles in cropped form; uncropped tiles get a window covering the whole tile."""
        if self.cropped:
            return self
        tile_size = str(self.layout.tile_size)
        return self.with_frame(
            with_exprs(self.frame, col0="0", row0="0", cols=tile_size, rows=tile_size)
        )

    def padded(self) -> Self:
        """Return the tiles with every band padded to the full tile size with nulls."""
        if not self.cropped:
            return self
        tile_size = self.layout.tile_size

        def pad_band(band: str) -> str:
            def pad_with_nulls(n_before: str, array_expr: str, n_after: str) -> str:
                null_expr = f"cast(NULL AS {self.cell_type(band)})"
                return f"concat(array_repeat({null_expr}, {n_before}), {array_expr}, array_repeat({null_expr}, {n_after}))"

            padded_row = pad_with_nulls(
                "col0",
                slice_band(band, "_r * cols", "cols"),
                f"{tile_size} - col0 - cols",
            )
            padded_rows = (
                f"flatten(transform(sequence(0, rows - 1), _r -> {padded_row}))"
            )
            padded_tile = pad_with_nulls(
                f"row0 * {tile_size}",
                padded_rows,
                f"({tile_size} - row0 - rows) * {tile_size}",
            )
            return f"IF(size({band}) = {self.tile_cells}, {band}, {padded_tile})"

        padded_bands = {band: pad_band(band) for band in self.bands}
        return self.with_frame(
            with_exprs(self.frame, **padded_bands).drop(*WINDOW_COLUMNS)
        )

    def cell(self, band: str, pos: str = "pos") -> str:
        """Return a SQL expression for ``band`` at index ``pos`` of the full tile, even if the tile is cropped."""
        if not self.cropped:
            return f"{band}[{pos}]"
        col = f"({pos} % {self.layout.tile_size} - col0)"
        row = f"(int({pos} div {self.layout.tile_size}) - row0)"
        return (
            f"IF({col} >= 0 AND {col} < cols, get({band}, {row} * cols + {col}), NULL)"
        )

    def cells(self) -> DataFrame:
        """Explode tiles into one row per stored cell, with the tile's other columns, ``pos`` and one value per band."""
        first_band, *other_bands = self.bands
        # posexplode_outer stops Catalyst from re-evaluating the array just to check that it is non-empty.
        exploded_df = self.frame.selectExpr(
            *self.labels,
            *other_bands,
            f"posexplode_outer({first_band}) AS (_i, {first_band})",
        )
        pos_expr = (
            f"int((row0 + _i div cols) * {self.layout.tile_size} + col0 + _i % cols)"
            if self.cropped
            else "_i"
        )
        label_columns = [name for name in self.labels if name not in WINDOW_COLUMNS]
        return exploded_df.selectExpr(
            *label_columns,
            f"{pos_expr} AS pos",
            first_band,
            *(f"{band}[_i] AS {band}" for band in other_bands),
        )

    def world_cells(self) -> DataFrame:
        """Return the rows of :meth:`cells` with data in any band, adding the global cell coordinates ``gx``, ``gy``."""
        return with_exprs(
            self.cells().where(any_valid(*self.bands)), **world_cell_exprs(self.layout)
        )


def cells_to_tiles(
    cells_df: DataFrame, keys: Sequence[str], layout: Layout, bands: Sequence[str]
) -> TileSet:
    """Aggregate cell rows into tiles; the inverse of :meth:`TileSet.cells`.

    Rows must be unique by ``keys`` and ``pos``. Missing cells are filled with no-data.
    """
    all_positions = f"sequence(0, {layout.tile_size**2 - 1})"
    null_bands = ", ".join(
        f"cast(NULL AS {cells_df.schema[band].dataType.simpleString()}) AS {band}"
        for band in bands
    )
    grouped_df = cells_df.groupBy(*keys).agg(
        *aliased_exprs(found=f"collect_list(struct(pos, {', '.join(bands)}))")
    )
    filled_df = with_exprs_once(
        grouped_df,
        found=f"sort_array(concat(found, transform(array_except({all_positions}, found.pos), pos -> struct(pos, {null_bands}))))",
    )
    return TileSet(
        filled_df.selectExpr(*keys, *(f"found.{band} AS {band}" for band in bands)),
        layout,
        tuple(bands),
    )

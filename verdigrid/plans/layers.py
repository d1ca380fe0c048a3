"""Jobs that derive new layers and statistics from the cells of spatial layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.cells import (
    VEGETATION_THRESHOLDS,
    map_bands,
    count_valid_cells,
    ndvi,
    ndvi_percent,
)
from verdigrid.functions.sql import double_literal, aliased_exprs, with_exprs
from verdigrid.operators.algebra import (
    apply_formulas,
    compute_ndvi_tiles,
    compute_vegetation_areas,
    with_tile_statistics,
)
from verdigrid.operators.focal import compute_focal_statistics
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.regions import find_regions
from verdigrid.operators.wavefront import UNVISITED, propagate_wavefront
from verdigrid.sources.polygons import to_geojson_features
from verdigrid.sources.tables import read_tiles
from verdigrid.storage.catalog import Catalog, cluster_by_z_order
from verdigrid.storage.outputs import write_table
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.tiles import LEVEL_KEY, POSITION_KEY, TileSet

# The water index, the enhanced vegetation index for reflectance scaled by 10,000, and the simple ratio.
COMMON_INDICES = (
    "ndwi = (green - nir) / (green + nir)",
    "evi = 2.5 * (nir - red) / (nir + 6 * red - 7.5 * blue + 10000)",
    "ratio = nir / red",
)


def ndvi_layer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    red: str = "red",
    nir: str = "nir",
) -> DataFrame:
    """Write the NDVI of every cell as a new catalog, and return it with per-tile statistics."""
    tiles = compute_ndvi_tiles(
        merge_tiles(read_tiles(spark, source, red, nir)), red, nir
    )
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(tiles)
    return with_tile_statistics(saved_tiles.frame.select(*POSITION_KEY, "ndvi"), "ndvi")


def band_algebra(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    formulas: Sequence[str] = COMMON_INDICES,
) -> DataFrame:
    """Apply formulas of the form ``name = arithmetic on bands`` to every cell.

    Each combination of formula and layer is written as a layer ``<layer>.<name>`` in a new catalog.
    """
    exprs_by_name = {
        name.strip(): expr
        for name, _, expr in (formula.partition("=") for formula in formulas)
    }
    if len(exprs_by_name) < max(len(formulas), 1) or not all(
        name.isidentifier() for name in exprs_by_name
    ):
        raise ValueError(
            "Give one or more formulas as 'name = arithmetic', with distinct names"
        )
    tiles = apply_formulas(merge_tiles(read_tiles(spark, source)), exprs_by_name)
    derived = with_exprs(
        tiles.frame, source_layer="layer", layer="layer || '.' || formula"
    )
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(
        tiles.with_frame(derived)
    )
    return saved_tiles.frame.selectExpr(
        "source_layer AS layer",
        "zoom",
        "x",
        "y",
        "formula",
        "results",
        f"{count_valid_cells('results')} AS cells",
    )


def tiles_to_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export imagery as a flat ``cells`` table with one georeferenced row per cell, partitioned by layer and zoom."""
    tiles = merge_tiles(read_tiles(spark, source))
    centre_exprs = aliased_exprs(
        lat=tiles.layout.lat("gy + 0.5D"), lng=tiles.layout.lng("gx + 0.5D")
    )
    # Cluster by Z-order before exploding, while rows are few and compact; the cells then stream to the files.
    cells = (
        cluster_by_z_order(tiles)
        .convert("DOUBLE")
        .world_cells()
        .select(*LEVEL_KEY, "gx", "gy", *centre_exprs, *tiles.bands)
    )
    return write_table(
        cells, f"{resolve_output_folder(spark, output)}/cells", LEVEL_KEY
    )


def focal_ndvi(spark: SparkSession, source: str, size: int = 5) -> DataFrame:
    """Compute the focal mean, min and max of NDVI in a ``size`` x ``size`` moving window, across tile borders."""
    cells = compute_focal_statistics(
        compute_ndvi_tiles(_read_red_nir_tiles(spark, source)), size
    ).world_cells()
    return cells.selectExpr(
        *LEVEL_KEY,
        "gx",
        "gy",
        "int(cells) AS cells",
        "focal_mean",
        "focal_min",
        "focal_max",
    )


def vegetation_area(
    spark: SparkSession, source: str, edges: Sequence[float] = VEGETATION_THRESHOLDS
) -> DataFrame:
    """Compute each layer's area of low, medium and high vegetation; ``edges`` are thresholds on NDVI times 100."""
    return compute_vegetation_areas(_read_red_nir_tiles(spark, source), edges)


def vegetation_patches(
    spark: SparkSession, source: str, threshold: float = VEGETATION_THRESHOLDS[-1]
) -> DataFrame:
    """Find and measure the connected patches whose NDVI times 100 is at least ``threshold``."""
    dense_expr = f"transform({map_bands(ndvi_percent, 'red', 'nir')}, v -> IF(v >= {double_literal(threshold)}, v, NULL))"
    return find_regions(
        _read_red_nir_tiles(spark, source).derive(dense=dense_expr)
    ).measures()


def water_outlines(
    spark: SparkSession, source: str, output: str | None = None, below: float = 0.0
) -> DataFrame:
    """Vectorise water bodies (NDVI less than ``below``) into polygons with holes, and write them to ``outlines``."""
    water_expr = map_bands(
        lambda red, nir: f"IF({ndvi(red, nir)} < {double_literal(below)}, 1Y, NULL)",
        "red",
        "nir",
    )
    outlines = checkpoint(
        find_regions(
            _read_red_nir_tiles(spark, source).derive(water=water_expr), outlined=True
        ).outlines()
    )
    to_geojson_features(outlines, "outline").write.json(
        f"{resolve_output_folder(spark, output)}/outlines"
    )
    return outlines


def distance_to_water(
    spark: SparkSession, source: str, below: float = 0.0
) -> DataFrame:
    """Compute each cell's shortest distance in steps to water (NDVI less than ``below``), with no-data as a barrier."""
    initial_state_expr = f"CASE WHEN v < {double_literal(below)} THEN 0 WHEN v IS NOT NULL THEN {UNVISITED} END"
    terrain_expr = (
        f"transform({map_bands(ndvi, 'red', 'nir')}, v -> {initial_state_expr})"
    )
    distance_tiles = propagate_wavefront(
        _read_red_nir_tiles(spark, source).derive(terrain=terrain_expr)
    )
    return distance_tiles.frame.selectExpr(
        *POSITION_KEY, "steps AS distances", "array_max(steps) AS farthest"
    )


def fill_spatial_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fill NDVI gaps by propagating values inward from their edges, write a catalog and return the filled cells."""
    unfilled_expr = map_bands(
        lambda red, nir: f"coalesce({ndvi(red, nir)}, {UNVISITED})", "red", "nir"
    )
    filled = propagate_wavefront(
        _read_red_nir_tiles(spark, source).derive(gappy=unfilled_expr)
    ).derive(ndvi="value", fill_round="steps")
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(filled)
    return (
        saved_tiles.world_cells()
        .where("fill_round > 0")
        .select(*LEVEL_KEY, "gx", "gy", "fill_round", "ndvi")
    )


def _read_red_nir_tiles(spark: SparkSession, source: str) -> TileSet:
    return merge_tiles(read_tiles(spark, source, "red", "nir"))

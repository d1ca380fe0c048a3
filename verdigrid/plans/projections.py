"""Jobs that reproject points, outlines, scenes and layers from one CRS or grid to another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.crs import (
    mercator_x,
    mercator_y,
    is_in_mercator_bounds,
    utm_epsg,
    with_utm,
)
from verdigrid.functions.geodesy import EPSG_WGS84, EPSG_WEB_MERCATOR
from verdigrid.functions.sql import clamp, double_literal, aliased_exprs, with_exprs
from verdigrid.layout import FloatingLayout, WorldLayout, tile_extent_exprs
from verdigrid.operators.blend import compute_balancing_gains, blend, with_seam_weights
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.scenes import compute_footprints
from verdigrid.operators.skew import lookup_join
from verdigrid.operators.warp import (
    CHUNK_BORDER,
    CHUNK_SIZE,
    reproject_nearest,
    resample,
)
from verdigrid.sources.polygons import (
    cut_at_antimeridian,
    build_field_rings,
    with_mercator_outline,
)
from verdigrid.sources.scan_lines import (
    build_band_patches,
    build_line_patches,
    stack_scenes,
    with_missing_bands,
)
from verdigrid.sources.scene_folders import SENSOR_BANDS, get_band_names
from verdigrid.sources.tables import read_table, read_tiles
from verdigrid.storage.catalog import Catalog
from verdigrid.storage.outputs import write_parquet, write_table
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.tiles import POSITION_KEY, RASTER_COLUMNS


def transform_points(spark: SparkSession, source: str, zoom: int = 9) -> DataFrame:
    """Project ground points to Web Mercator and to their UTM zone, and compute each point's map tile."""
    layout = WorldLayout()
    points = with_exprs(
        read_table(spark, source, "ground_points"), usable=is_in_mercator_bounds()
    )
    points = with_exprs(
        points,
        lat="IF(usable, lat, NULL)",
        lng="IF(usable, lng, NULL)",
        zoom=str(int(zoom)),
    )
    points = with_utm(with_exprs(points, utm_epsg=utm_epsg()), "utm_epsg")
    mercator_exprs = aliased_exprs(
        merc_x=mercator_x("lng"),
        merc_y=mercator_y("lat"),
        x=layout.tile_of(layout.gx()),
        y=layout.tile_of(layout.gy()),
    )
    return points.select(
        "point_id", "usable", *mercator_exprs, "utm_epsg", "easting", "northing"
    )


def reproject_fields(
    spark: SparkSession, source: str, antimeridian: bool = False
) -> DataFrame:
    """Project field outlines to Web Mercator, with their bounding boxes and perimeters.

    If ``antimeridian`` is set, fields are split at the antimeridian and returned as one row per ``part``.
    """
    rings = build_field_rings(read_table(spark, source, "field_vertices"))
    if antimeridian:
        rings = cut_at_antimeridian(
            rings, WorldLayout(EPSG_WEB_MERCATOR), numbered=True
        )
    return with_mercator_outline(rings).drop("ring")


def scene_footprints(
    spark: SparkSession,
    source: str,
    epsg: int = EPSG_WEB_MERCATOR,
    tile_size: int = 256,
) -> DataFrame:
    """Compute each scene's footprint in degrees, best-fit zoom and tile range, for planning an ingest."""
    footprints = compute_footprints(
        read_table(spark, source, "scenes"), WorldLayout(epsg, tile_size)
    )
    bounds_cols = (
        "west",
        "south",
        "east",
        "north",
        "zoom",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )
    return footprints.select("scene_id", *bounds_cols, "layer_zoom", "zoom_differs")


def stack_and_tile_scenes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
    tile_size: int = 512,
) -> DataFrame:
    """Stack the bands of decoded scenes in the given order, and tile each scene on its native grid.

    Scenes that are missing an entire band are written to ``refused``.
    """
    scan_lines = read_table(spark, source, "scan_lines")
    scenes = checkpoint(
        with_missing_bands(read_table(spark, source, "scenes"), scan_lines, bands)
    )
    rejected = scenes.where("size(missing) > 0").select("scene_id", "missing")
    write_parquet(rejected, f"{resolve_output_folder(spark, output)}/refused")
    tiles = stack_scenes(
        scenes.where("size(missing) = 0"), scan_lines, bands, FloatingLayout(tile_size)
    )
    extent = tile_extent_exprs(tiles.layout)
    georef_exprs = aliased_exprs(
        tile_cols="cols",
        tile_rows="rows",
        epsg="grid_epsg",
        xmin=extent["xmin"],
        ymax=extent["ymax"],
    )
    return tiles.frame.select("scene_id", "x", "y", *georef_exprs, *tiles.bands)


def reproject_scenes(
    spark: SparkSession,
    source: str,
    bands: Sequence[str] = SENSOR_BANDS,
    epsg: int = EPSG_WEB_MERCATOR,
) -> DataFrame:
    """Reproject each decoded scene to the world grid at its best-fit zoom, sampling bilinearly at exact positions."""
    layout = WorldLayout(epsg)
    band_names = get_band_names(bands)
    chunks = _read_band_patches(spark, source, bands, layout.zoom_for())
    tiles = resample(
        chunks, ["scene_id", "zoom"], band_names, layout, {"bilinear": band_names}
    )
    return tiles.world_cells().select("scene_id", "gx", "gy", "zoom", *band_names)


def approx_reproject(
    spark: SparkSession,
    source: str,
    bands: Sequence[str] = SENSOR_BANDS,
    zoom: int = 9,
    tolerance: float = 0.125,
) -> DataFrame:
    """Reproject scenes for previews by nearest neighbour, with a position error of at most ``tolerance`` source cells."""
    band_names = get_band_names(bands)
    position_cols = ("source_col", "source_row")
    chunks = _read_band_patches(spark, source, bands, str(int(zoom)))
    tiles = resample(
        chunks,
        ["scene_id"],
        band_names,
        WorldLayout(),
        {"position": position_cols, "nearest": band_names},
        tolerance,
    )
    band_exprs = aliased_exprs(**{name: f"int({name})" for name in band_names})
    return tiles.world_cells().select(
        "scene_id", "gx", "gy", *position_cols, *band_exprs
    )


def resample_scenes(
    spark: SparkSession, source: str, cell_size: float = 300.0
) -> DataFrame:
    """Resample every band of every scene to one grid per UTM zone, by both nearest neighbour and bilinear interpolation.

    Cell (i, j) is the i-th east and the j-th north of the zone's origin.
    """
    scenes = read_table(spark, source, "scenes").select("scene_id", *RASTER_COLUMNS)
    size_expr = double_literal(cell_size)
    scenes = with_exprs(
        scenes,
        grid_epsg="epsg",
        grid_xmin="0D",
        grid_ymax="0D",
        cell_width=size_expr,
        cell_height=size_expr,
    )
    chunks = build_line_patches(
        scenes, read_table(spark, source, "scan_lines"), CHUNK_SIZE, CHUNK_BORDER
    )
    outputs = {"nearest": ["nearest"], "bilinear": ["bilinear"]}
    cells = resample(
        chunks, ["scene_id", "band"], ["cells"], FloatingLayout(256), outputs
    ).world_cells()
    return cells.selectExpr(
        "scene_id",
        "band",
        "gx AS i",
        "-1 - gy AS j",
        "int(nearest) AS nearest",
        "bilinear",
    )


def seamless_mosaic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
    feather: int = 4,
) -> DataFrame:
    """Balance the brightness of each layer's overlapping scenes and blend them along seams into one mosaic.

    Each layer uses the Web Mercator grid at the zoom of its first scene. Writes the gain applied
    to each scene and band to ``gains``, and the image, one row per cell, to ``mosaic``.
    """
    layout = WorldLayout()
    band_names = get_band_names(bands)
    output_folder = resolve_output_folder(spark, output)
    scenes = with_exprs(
        read_table(spark, source, "scenes"),
        clearness=f"1 - {clamp('coalesce(cloud_cover, 50)', 0, 100)} / 200",
    )
    layer_zooms = scenes.groupBy("layer").agg(
        *aliased_exprs(zoom=f"min_by({layout.zoom_for()}, scene_id)")
    )
    scenes = lookup_join(
        scenes.select("scene_id", "layer", "clearness", *RASTER_COLUMNS),
        layer_zooms,
        ["layer"],
        ["scene_id"],
    )
    chunks = build_band_patches(
        scenes, read_table(spark, source, "scan_lines"), bands, CHUNK_SIZE, CHUNK_BORDER
    )
    passthrough_cols = [
        "scene_id",
        "layer",
        "zoom",
        "clearness",
        "cell_size",
        "n_cols",
        "n_rows",
    ]
    resampled = resample(
        chunks,
        passthrough_cols,
        band_names,
        layout,
        {"bilinear": band_names, "position": ("source_col", "source_row")},
    )
    weighted = with_seam_weights(resampled, band_names, feather)
    weighted = weighted.with_frame(checkpoint(weighted.frame))
    gains = write_table(
        compute_balancing_gains(weighted, band_names), f"{output_folder}/gains"
    )
    return write_table(blend(weighted, band_names, gains), f"{output_folder}/mosaic")


def reproject_layers_nearest(
    spark: SparkSession, source: str, output: str | None = None, epsg: int = EPSG_WGS84
) -> DataFrame:
    """Reproject stored layers to the other world grid as a new catalog, preserving cell values (nearest neighbour)."""
    tiles = reproject_nearest(merge_tiles(read_tiles(spark, source)), epsg)
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(
        tiles, described=True
    )
    return saved_tiles.frame.select(*POSITION_KEY, *tiles.bands)


def _read_band_patches(
    spark: SparkSession, source: str, bands: Sequence[str], zoom: str
) -> DataFrame:
    scenes = with_exprs(
        read_table(spark, source, "scenes").select("scene_id", *RASTER_COLUMNS),
        zoom=zoom,
    )
    return build_band_patches(
        scenes, read_table(spark, source, "scan_lines"), bands, CHUNK_SIZE, CHUNK_BORDER
    )

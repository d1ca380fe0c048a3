"""Scene-level operations on native grids: footprints, archive search, band stacking and calibration."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.crs import central_meridian, with_lat_lng, with_utm
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.layout import NATIVE_GRID_COLUMNS, FloatingLayout, WorldLayout
from verdigrid.operators.boxes import join_boxes
from verdigrid.operators.patches import (
    Canvas,
    map_canvases,
    overlay_patches,
    build_patch_ddl,
)
from verdigrid.operators.skew import lookup_join
from verdigrid.sources.rasters import CorruptFileTracker
from verdigrid.sources.scene_folders import (
    CLOUD_FLAG,
    FILL_FLAG,
    QUALITY_BAND,
    SCENE_KEY,
    get_band_names,
    decode_scene_patches,
    with_georeference,
)
from verdigrid.sources.scene_metadata import with_numeric_metadata
from verdigrid.tiles import TileSet

_SCENE_TILE_KEY = (*SCENE_KEY, "x", "y")
_FAR_EDGE_EXPRS = {
    "xmax": "xmin + n_cols * cell_size",
    "ymin": "ymax - n_rows * cell_size",
}


def compute_footprints(scenes: DataFrame, layout: WorldLayout) -> DataFrame:
    """Return each scene's corner bounds in degrees and tile coordinates, its zoom, and the zoom of its layer's first scene."""
    scenes = with_exprs(scenes, zoom=layout.zoom_for())
    x = layout.tile_of(layout.gx())
    y = layout.tile_of(layout.gy())
    bounds = (
        _explode_corners(scenes)
        .groupBy("scene_id", "layer", "zoom")
        .agg(
            *aliased_exprs(
                west="min(lng)", south="min(lat)", east="max(lng)", north="max(lat)"
            ),
            *aliased_exprs(
                min_x=f"min({x})",
                min_y=f"min({y})",
                max_x=f"max({x})",
                max_y=f"max({y})",
            ),
        )
    )
    layer_zooms = scenes.groupBy("layer").agg(
        *aliased_exprs(layer_zoom="min_by(zoom, scene_id)")
    )
    return with_exprs(
        lookup_join(bounds, layer_zooms, ["layer"], ["scene_id"]),
        zoom_differs="zoom != layer_zoom",
    )


def select_best_scenes(vertices: DataFrame, scenes: DataFrame) -> DataFrame:
    """For each field, count the scenes that contain all its vertices and select the best one.

    Scenes are ranked by lowest cloud cover, then latest acquisition time, then lowest scene ID.

    A scene contains a field if and only if it contains the field's bounding box in the scene's UTM zone,
    so vertices are projected once per nearby zone rather than once per scene. Scenes with the same
    footprint, such as a satellite's repeat passes, are deduplicated to the best one before the join.
    """
    rank_expr = """struct(cloud_cover IS NULL AS unrated, cloud_cover, acquired_at IS NULL AS undated,
                     -unix_micros(acquired_at) AS age, scene_id, acquired_at)"""
    footprints = with_exprs(scenes, **_FAR_EDGE_EXPRS).groupBy(
        "epsg", "xmin", "ymin", "xmax", "ymax"
    )
    footprints = with_exprs(
        footprints.agg(*aliased_exprs(passes="count(*)", best=f"min({rank_expr})")),
        **{
            f"{bound}_{axis}": f"floor({axis}{bound})"
            for bound in ("min", "max")
            for axis in "xy"
        },
    )

    zone_vertices = with_exprs(vertices, degree="pmod(floor(lng), 360)").join(
        F.broadcast(_explode_zone_longitudes(scenes)), "degree"
    )
    field_boxes = (
        with_utm(zone_vertices, "epsg")
        .groupBy("field_id", "epsg")
        .agg(
            *aliased_exprs(
                west="min(easting)",
                south="min(northing)",
                east="max(easting)",
                north="max(northing)",
                seen="count(*)",
            )
        )
    )
    pairs = join_boxes(
        with_exprs(field_boxes, x="floor(west)", y="floor(south)"), footprints, ["epsg"]
    )
    pairs = pairs.where(
        "west >= xmin AND east < xmax AND south > ymin AND north <= ymax"
    )
    matches = pairs.groupBy("field_id", "seen").agg(
        *aliased_exprs(candidates="sum(passes)", best="min(best)")
    )
    # Joining on the vertex count excludes zones that matched only some of a field's vertices.
    vertex_counts = vertices.groupBy("field_id").agg(*aliased_exprs(seen="count(*)"))
    return vertex_counts.join(matches, ["field_id", "seen"], "left").selectExpr(
        "field_id",
        "coalesce(candidates, 0) AS candidates",
        "best.scene_id",
        "best.cloud_cover",
        "best.acquired_at",
    )


def stack_scene_bands(
    files: DataFrame,
    scenes: DataFrame,
    bands: Sequence[str],
    layout: FloatingLayout,
    passthrough_cols: Sequence[str] = (),
    corrupt_file_tracker: CorruptFileTracker | None = None,
) -> TileSet:
    """Stack audited scenes into cropped tiles on their native grids: ``bands``, then ``qa`` (no-data if unusable)."""
    patches, band_names = _read_folder_patches(
        files, scenes, bands, layout, passthrough_cols, corrupt_file_tracker
    )
    return overlay_patches(
        patches, _SCENE_TILE_KEY, layout, band_names, cell_type="FLOAT"
    )


def with_calibration(folders: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Add each audited scene's ``sun`` elevation, per-band ``gains`` and ``offsets``, and rejection ``reason``, if any."""
    metadata_keys = {
        f"{kind}_{band}": f"REFLECTANCE_{kind}_BAND_{band}"
        for kind in ("MULT", "ADD")
        for band in bands
    }
    folders = with_exprs(
        with_numeric_metadata(
            folders, "metadata.file.text", sun="SUN_ELEVATION", **metadata_keys
        ),
        gains=f"array({', '.join(f'MULT_{band}' for band in bands)})",
        offsets=f"array({', '.join(f'ADD_{band}' for band in bands)})",
    ).drop(*metadata_keys)
    return with_exprs(
        folders,
        reason="""CASE
            WHEN band_fault IS NOT NULL THEN band_fault
            WHEN NOT has_quality THEN 'no_usable_quality_band'
            WHEN metadata.files != 1 THEN time_fault
            WHEN sun IS NULL OR exists(concat(gains, offsets), n -> n IS NULL) THEN 'no_calibration'
            WHEN sun <= 0 THEN 'sun_below_horizon' END""",
    )


def compute_reflectance(
    files: DataFrame,
    scenes: DataFrame,
    bands: Sequence[str],
    corrupt_file_tracker: CorruptFileTracker | None = None,
) -> TileSet:
    """Compute top-of-atmosphere reflectance for calibrated scenes, masking cloud and fill cells.

    Each tile also has per-band statistics: the counts of ``masked`` and valid (``kept``) values, and the
    minimum (``low``), maximum (``high``) and sum (``total``) of the valid values, computed before
    they are stored in single precision.
    """
    layout = FloatingLayout()
    band_names = get_band_names(bands)
    calibration_cols = ("sun", "gains", "offsets")

    def calibrate_tiles(tiles: Iterator[Canvas]) -> Iterator[Record]:
        for tile in tiles:
            sun_elevation, gains, offsets = (
                tile.header[name] for name in calibration_cols
            )
            raw_values = tile.cells[:-1]
            qa_flags = np.nan_to_num(tile.cells[-1], nan=FILL_FLAG).astype(int)
            is_masked = qa_flags & (FILL_FLAG | CLOUD_FLAG) != 0
            tile.cells = (
                gains[:, None, None] * raw_values + offsets[:, None, None]
            ) / np.sin(np.radians(sun_elevation))
            tile.cells[:, is_masked] = np.nan
            values = tile.cells.reshape(len(band_names), -1)
            yield tile.patch(band_names) | {
                "masked": np.isfinite(raw_values[:, is_masked]).sum(axis=1),
                "kept": np.isfinite(values).sum(axis=1),
                "low": np.fmin.reduce(values, axis=1),
                "high": np.fmax.reduce(values, axis=1),
                "total": np.nansum(values, axis=1),
            }

    patches, input_bands = _read_folder_patches(
        files, scenes, bands, layout, calibration_cols, corrupt_file_tracker
    )
    stats_ddl = "masked ARRAY<INT>, kept ARRAY<INT>, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, total ARRAY<DOUBLE>"
    schema = derive_schema(
        patches,
        [*_SCENE_TILE_KEY, *NATIVE_GRID_COLUMNS],
        f"{build_patch_ddl(band_names, 'FLOAT')}, {stats_ddl}",
    )
    return TileSet(
        map_canvases(patches, _SCENE_TILE_KEY, input_bands, calibrate_tiles, schema),
        layout,
        band_names,
    )


def summarise_bands(reflectance_df: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Aggregate the tile statistics from :func:`compute_reflectance` by scene and band."""
    per_tile = reflectance_df.select(
        *SCENE_KEY,
        F.lit(list(bands)).alias("band"),
        "masked",
        "kept",
        "low",
        "high",
        "total",
    )
    per_band = per_tile.selectExpr(
        *SCENE_KEY, "inline(arrays_zip(band, masked, kept, low, high, total))"
    )
    return per_band.groupBy(*SCENE_KEY, "band").agg(
        *aliased_exprs(
            cells="sum(kept)",
            masked="sum(masked)",
            value_min="min(low)",
            value_max="max(high)",
            value_mean="try_divide(sum(total), sum(kept))",
        )
    )


def _read_folder_patches(
    files: DataFrame,
    scenes: DataFrame,
    bands: Sequence[str],
    layout: FloatingLayout,
    passthrough_cols: Sequence[str],
    corrupt_file_tracker: CorruptFileTracker | None = None,
) -> tuple[DataFrame, tuple[str, ...]]:
    bands = [*bands, QUALITY_BAND]
    bands_expr = "IF(has_quality, array_append(bands, quality), bands)"
    scenes = with_exprs(
        with_georeference(scenes), bands=bands_expr, **NATIVE_GRID_COLUMNS
    )
    patches = decode_scene_patches(
        files,
        scenes,
        [*NATIVE_GRID_COLUMNS, *passthrough_cols],
        bands,
        layout.tile_size,
        damage=corrupt_file_tracker,
    )
    return patches.withColumnsRenamed({"block_x": "x", "block_y": "y"}), get_band_names(
        bands
    )


def _explode_corners(scenes: DataFrame) -> DataFrame:
    corners = with_exprs(
        with_exprs(scenes, **_FAR_EDGE_EXPRS), easting="explode(array(xmin, xmax))"
    )
    return with_lat_lng(
        with_exprs(corners, northing="explode(array(ymin, ymax))"), "epsg"
    )


def _explode_zone_longitudes(scenes: DataFrame) -> DataFrame:
    """Return one row per UTM zone and whole ``degree`` of longitude near its scenes (at most 120 * 360 rows)."""
    # Between its corners, a raster edge curves towards the central meridian, never away from it.
    meridian = central_meridian("epsg")
    lng_bounds = aliased_exprs(
        first=f"floor(min(least(lng, {meridian}))) - 1",
        last=f"floor(max(greatest(lng, {meridian}))) + 1",
    )
    degrees_expr = (
        "explode(array_distinct(transform(sequence(first, last), d -> pmod(d, 360))))"
    )
    return (
        _explode_corners(scenes)
        .groupBy("epsg")
        .agg(*lng_bounds)
        .select("epsg", *aliased_exprs(degree=degrees_expr))
    )

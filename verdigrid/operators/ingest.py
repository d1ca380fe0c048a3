"""Ingests raster files into catalog layers: validate, decode, resample, merge, build pyramids and commit."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from verdigrid.functions.cells import count_valid_cells, sum_valid_cells
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.layout import MAX_ZOOM, FloatingLayout, Layout, WorldLayout
from verdigrid.operators.maintenance import write_layers
from verdigrid.operators.skew import lookup_join
from verdigrid.operators.warp import CHUNK_BORDER, CHUNK_SIZE, warp_and_merge
from verdigrid.sources.rasters import (
    CorruptFileTracker,
    decode_pieces,
    prefilter_files,
    join_patches_to_rasters,
    read_raster_header,
    pivot_bands,
)
from verdigrid.sources.scene_folders import (
    SCENE_KEY,
    audit_folders,
    get_band_names,
    describe_files,
    build_quarantine_report,
    decode_scene_patches,
    with_georeference,
)
from verdigrid.storage.catalog import Catalog, drop_layers
from verdigrid.storage.scratch import checkpoint, materialize_with_stats
from verdigrid.storage.store import Draft
from verdigrid.tiles import LEVEL_KEY, RASTER_COLUMNS, TileSet

QUARANTINE_TABLE = "quarantine"
MIXED_ZOOMS = "mixed_zooms"
FILES_TABLE = "files"

# Partition expression for the files table, so that each batch reads only the partitions containing its layers.
_LAYER_BUCKET_EXPR = "pmod(hash(layer), 256)"


def ingest_scene_folders(
    files: DataFrame,
    catalog: Catalog,
    bands: Sequence[str],
    layout: WorldLayout,
    timed: bool = False,
    step: str | None = None,
) -> TileSet:
    """Ingest scene folders in one commit, replacing their layers, and return the tiles as written.

    A layer takes the zoom that suits its first scene by name, and that order also decides where
    scenes overlap. Timed layers keep instants apart. The commit also holds this run's reports:
    ``quarantine`` lists refused scenes and the files whose corrupt blocks were left out, and
    ``mixed_zooms`` the layers whose scenes suit different zooms.
    """
    folders = with_georeference(audit_folders(describe_files(files, bands), bands))
    native_zoom = layout.zoom_for()
    reject_reasons = f"band_fault, {'time_fault' if timed else 'NULL'}, IF({native_zoom} > {MAX_ZOOM}, 'cells_too_fine', NULL)"
    folders = checkpoint(
        with_exprs(folders, reason=f"coalesce({reject_reasons})").drop(
            "metadata", "quality"
        )
    )
    scenes = folders.where("reason IS NULL")
    layers = scenes.groupBy("layer").agg(
        *aliased_exprs(
            zoom=f"min_by({native_zoom}, scene)",
            zooms=f"sort_array(collect_set({native_zoom}))",
        )
    )
    layers = materialize_with_stats(layers, top="coalesce(max(zoom), 0)")

    merge_keys = [*LEVEL_KEY, "instant"] if timed else LEVEL_KEY
    corrupt_files = CorruptFileTracker(files)
    scenes = lookup_join(scenes, layers, ["layer"], ["scene"])
    chunks = decode_scene_patches(
        files,
        scenes,
        [*merge_keys, *RASTER_COLUMNS],
        bands,
        CHUNK_SIZE,
        CHUNK_BORDER,
        corrupt_files,
    )
    base_tiles = warp_and_merge(
        chunks, SCENE_KEY, merge_keys, get_band_names(bands), layout, "bilinear"
    )
    with catalog.commit(step) as draft:
        written = write_layers(draft, base_tiles, layers.facts["top"], layers.rows)
        draft.replace(QUARANTINE_TABLE, build_quarantine_report(folders, corrupt_files))
        draft.replace(MIXED_ZOOMS, layers.frame.where("size(zooms) > 1"))
    return written


def ingest_rasters(
    files: DataFrame,
    catalog: Catalog,
    layout: Layout,
    method: str,
    multiband: bool,
    pyramid: bool = True,
) -> TileSet:
    """Ingest GeoTIFFs labelled with a ``layer`` column in a single commit, and return the written tiles.

    With ``multiband``, each layer comes from its first readable file by path, with all bands as ``b0``, ``b1``...
    Otherwise it is a mosaic of the first band of all its files, merged in path order. The first file determines
    the zoom, or the grid in a floating layout. ``quarantine`` lists rejected files and files whose
    corrupt blocks were skipped.
    """
    layers = _resample_rasters(files, layout, method, multiband)
    with catalog.commit() as draft:
        written = write_layers(
            draft, layers.base, layers.top if pyramid else None, layers.count
        )
        rejected = layers.verdicts.where("reason IS NOT NULL")
        draft.replace(
            QUARANTINE_TABLE,
            union_all([rejected, layers.damage.report("file_path", "layer")]),
        )
    return written


def add_multiband_files(
    draft: Draft, files: DataFrame, layout: WorldLayout, method: str
) -> None:
    """Incrementally ingest a batch of GeoTIFFs, producing the same layers as :func:`ingest_rasters` on all files so far.

    A file replaces a layer if its path sorts at or before that of the layer's current source file. The ``files`` table
    has one row per file, with a ``reason`` if it is unused. The ``damaged`` log lists files with corrupt blocks.
    """
    holders = files.select("layer", "file_path").limit(0)
    if draft.partitions(FILES_TABLE):
        partitions = draft.partitions_for(
            FILES_TABLE, with_exprs(files, shelf=_LAYER_BUCKET_EXPR)
        )
        holders = (
            draft.read(FILES_TABLE, partitions)
            .where("reason IS NULL")
            .select(*holders.columns)
        )
    layers = _resample_rasters(files, layout, method, multiband=True, holders=holders)
    replaced = checkpoint(
        holders.join(layers.verdicts.where("reason IS NULL"), "layer", "left_semi")
    )
    # Drop replaced layers explicitly, since a file with no data produces no tiles to overwrite the old ones.
    drop_layers(draft, [row.layer for row in replaced.select("layer").collect()])
    write_layers(draft, layers.base, layers.top, layers.count)

    superseded = with_exprs(
        replaced.join(layers.verdicts, "file_path", "left_anti"), reason="'name_taken'"
    )
    file_statuses = union_all([layers.verdicts.distinct(), superseded])
    draft.upsert(
        FILES_TABLE,
        with_exprs(file_statuses, shelf=_LAYER_BUCKET_EXPR),
        ["file_path"],
        ["shelf"],
    )
    draft.log("damaged", layers.damage.report("file_path", "layer"))


def compute_tile_totals(tiles: TileSet, *labels: str) -> DataFrame:
    """Return each tile's ``labels`` columns, count of ``cells`` valid in any band, and per-band sums."""
    sums = {f"{band}_sum": sum_valid_cells(band) for band in tiles.bands}
    return tiles.frame.select(
        *labels,
        *aliased_exprs(cells=f"bigint({count_valid_cells(*tiles.bands)})", **sums),
    )


def band_totals(tiles: TileSet, *labels: str) -> DataFrame:
    """Return the count, sum, minimum and maximum of valid cells per tile and non-empty ``band`` (zero-based)."""
    # Spark interprets SQL lambdas, and anything sharing a generator with one, without codegen. Here only the sum is affected.
    bands = tiles.frame.selectExpr(
        *labels, f"posexplode(array({', '.join(tiles.bands)})) AS (band, _values)"
    )
    null_cells = (
        "array_remove(array_remove(cast(_values AS ARRAY<BOOLEAN>), true), false)"
    )
    totals = aliased_exprs(
        cells=f"bigint(size(_values) - size({null_cells}))",
        value_sum=sum_valid_cells("_values"),
        value_min="array_min(_values)",
        value_max="array_max(_values)",
    )
    return bands.select(*labels, "band", *totals).where("value_min IS NOT NULL")


@dataclass(frozen=True)
class _ResampledLayers:
    """Resampled ``base`` tiles, with the layer ``count``, maximum zoom (``top``) and per-file rejection reasons (``verdicts``)."""

    base: TileSet
    count: int
    top: int | None
    verdicts: DataFrame
    damage: CorruptFileTracker


def _resample_rasters(
    files: DataFrame,
    layout: Layout,
    method: str,
    multiband: bool,
    holders: DataFrame | None = None,
) -> _ResampledLayers:
    """Validate and resample ``files``. ``holders`` lists each stored layer's source file, which takes precedence over later paths."""
    headers = files.select(
        "file_path", "layer", read_raster_header(files).alias("raster")
    )
    headers = checkpoint(headers.select("file_path", "layer", "raster.*"))
    is_floating = isinstance(layout, FloatingLayout)
    exceeds_max_zoom = "false" if is_floating else f"{layout.zoom_for()} > {MAX_ZOOM}"
    valid_headers = headers.where(f"problem IS NULL AND NOT {exceeds_max_zoom}")
    if holders is not None:
        valid_headers = lookup_join(
            valid_headers,
            holders.withColumnRenamed("file_path", "holder"),
            ["layer"],
            ["file_path"],
            "left",
        )
        valid_headers = valid_headers.where("holder IS NULL OR file_path <= holder")
    layers = materialize_with_stats(
        _resolve_layer_grids(valid_headers, layout),
        top="max(zoom)",
        bands="max(layer_bands)",
    )
    headers = with_exprs(
        lookup_join(headers, layers, ["layer"], ["file_path"], "left"),
        reason=f"""CASE
            WHEN problem IS NOT NULL THEN 'unreadable'
            WHEN {exceeds_max_zoom} THEN 'cells_too_fine'
            WHEN {"file_path IS DISTINCT FROM first_path" if multiband else "false"} THEN 'name_taken'
            WHEN {"epsg != grid_epsg" if is_floating else "false"} THEN 'other_crs' END""",
    )

    band_names = (
        [f"b{band}" for band in range(layers.facts["bands"] or 1)]
        if multiband
        else ["b0"]
    )
    merge_keys = [*LEVEL_KEY, *layout.grid()] if is_floating else LEVEL_KEY
    accepted = headers.where("reason IS NULL").select(
        "file_path", *merge_keys, *RASTER_COLUMNS
    )
    corrupt_files = CorruptFileTracker(files)
    pieces = decode_pieces(
        prefilter_files(files, accepted),
        ["file_path"],
        CHUNK_SIZE,
        CHUNK_BORDER,
        len(band_names),
        corrupt_files,
    )
    chunks = pivot_bands(
        join_patches_to_rasters(pieces, accepted, ["file_path"], CHUNK_SIZE), band_names
    )
    base_tiles = warp_and_merge(
        chunks, ["file_path"], merge_keys, band_names, layout, method
    )
    file_statuses = headers.select("file_path", "layer", "reason", "problem")
    return _ResampledLayers(
        base_tiles, layers.rows, layers.facts["top"], file_statuses, corrupt_files
    )


def _resolve_layer_grids(headers: DataFrame, layout: Layout) -> DataFrame:
    """Derive each layer's zoom, band count and, for a floating layout, grid from its first file by path."""
    first_file = "min(struct(file_path, n_bands, epsg, cell_size, xmin, ymax))"
    by_crs = headers.groupBy("layer", "epsg").agg(
        *aliased_exprs(first=first_file, west="min(xmin)", north="max(ymax)")
    )
    layers = by_crs.groupBy("layer").agg(
        *aliased_exprs(chosen="min(struct(first, west, north))")
    )
    layers = layers.select("layer", "chosen.first.*", "chosen.west", "chosen.north")
    if isinstance(layout, WorldLayout):
        grid_exprs = {"zoom": layout.zoom_for()}
    else:
        grid_exprs = {
            "zoom": "0",
            "grid_epsg": "epsg",
            "grid_xmin": "xmin - ceil((xmin - west) / cell_size) * cell_size",
            "grid_ymax": "ymax + ceil((north - ymax) / cell_size) * cell_size",
            "cell_width": "cell_size",
            "cell_height": "cell_size",
        }
    return layers.select(
        "layer",
        *aliased_exprs(first_path="file_path", layer_bands="n_bands", **grid_exprs),
    )

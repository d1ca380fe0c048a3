"""Jobs that ingest GeoTIFF files into tile catalogs.

Each job publishes all its levels, their metadata and its reports in one commit, so an interrupted run
leaves the catalog unchanged and is safe to retry. The returned rows are read from the catalog.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.cells import VEGETATION_THRESHOLDS
from verdigrid.functions.geodesy import EPSG_WGS84, EPSG_WEB_MERCATOR
from verdigrid.functions.sql import aliased_exprs, file_stem, union_all
from verdigrid.layout import FloatingLayout, WorldLayout
from verdigrid.operators.ingest import (
    band_totals,
    ingest_rasters,
    ingest_scene_folders,
    compute_tile_totals,
)
from verdigrid.operators.zonal import DeduplicatedRequests, summarise_vegetation
from verdigrid.sources.scene_folders import SENSOR_BANDS
from verdigrid.sources.tables import (
    fingerprint,
    resolve_raster_prefix,
    read_files,
    read_table,
    reads_images,
)
from verdigrid.storage.catalog import Catalog, compute_level_metadata
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.tiles import LEVEL_KEY

# Resampling introduces rounding error, so a value within this tolerance below a bin edge counts as on the edge.
_EDGE_TOLERANCE = 1e-9


@reads_images
def ingest_scenes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
    epsg: int = EPSG_WGS84,
    tile_size: int = 256,
) -> DataFrame:
    """Ingest scene folders into a pyramided catalog, by default in latitude and longitude."""
    files = read_files(spark, source, "scene_files")
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    tiles = ingest_scene_folders(files, catalog, bands, WorldLayout(epsg, tile_size))
    return compute_tile_totals(tiles, *tiles.keys, "z_index")


@reads_images
def ingest_scenes_timed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
    epsg: int = EPSG_WEB_MERCATOR,
    tile_size: int = 256,
) -> DataFrame:
    """Ingest scene folders into a space-time catalog, dated by their metadata, with a pyramid per instant."""
    files = read_files(spark, source, "scene_files")
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    tiles = ingest_scene_folders(
        files, catalog, bands, WorldLayout(epsg, tile_size), timed=True
    )
    return compute_tile_totals(tiles, *tiles.keys, "z_index")


def describe_ingested_catalogs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Describe every level of an ingested catalog: its CRS, layout, key bounds, extent and timestamps.

    If the source holds scene folders, they are first ingested into the catalogs ``spatial`` and ``timed``.
    """
    catalogs = [Catalog(spark, source)]
    if not catalogs[0].exists():
        output_folder = resolve_output_folder(spark, output)
        ingest_scenes(spark, source, f"{output_folder}/spatial")
        ingest_scenes_timed(spark, source, f"{output_folder}/timed")
        catalogs = [
            Catalog(spark, f"{output_folder}/{kind}") for kind in ("spatial", "timed")
        ]
    levels = union_all(
        compute_level_metadata(
            tiles,
            kind=f"'{tiles.kind}'",
            tile_keys=f"count(DISTINCT {', '.join(tiles.keys[2:])})",
        )
        for tiles in map(Catalog.tiles, catalogs)
    )
    return levels.select(
        "kind",
        *LEVEL_KEY,
        *aliased_exprs(epsg="int(split_part(crs, ':', 2))", tile_size="tile_size"),
        *aliased_exprs(base_zoom="max(zoom) OVER (PARTITION BY kind, layer)"),
        *(
            "tile_keys",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
            "xmin",
            "ymin",
            "xmax",
            "ymax",
        ),
        *("cell_width", "cell_height", "times"),
    )


@reads_images
def ingest_multiband_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folder: str | None = None,
    epsg: int = EPSG_WEB_MERCATOR,
    tile_size: int = 256,
) -> DataFrame:
    """Ingest each multiband GeoTIFF as a pyramided layer named after the file.

    Reads the files under ``folder``, which defaults to ``multiband``, or to the whole tree if it has no such folder.
    """
    files = _read_raster_files(spark, source, folder, "multiband")
    files = files.withColumn(
        "layer", F.expr(file_stem("substring_index(file_path, '/', -1)"))
    )
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    tiles = ingest_rasters(
        files, catalog, WorldLayout(epsg, tile_size), "bilinear", multiband=True
    )
    totals = band_totals(tiles, *tiles.keys, "z_index")
    return totals.select(
        *tiles.keys, "band", "z_index", "cells", "value_sum", "value_min", "value_max"
    )


@reads_images
def ingest_layer_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folder: str | None = None,
    layer: str | None = None,
    epsg: int = EPSG_WEB_MERCATOR,
    scheme: Literal["zoomed", "floating"] = "zoomed",
    pyramid: bool = True,
    tile_size: int = 256,
    method: Literal["nearest", "bilinear"] = "nearest",
) -> DataFrame:
    """Ingest a folder of single-band rasters in one run: one layer per file or subfolder of part files.

    Reads the files under ``folder``, which defaults to ``single``, or to the whole tree if it has no such folder.
    ``layer`` limits the run to one layer. The 'floating' scheme keeps each layer on the grid of its
    first file, as a single level, and so ignores ``epsg`` and ``pyramid``.
    """
    files = _read_raster_files(spark, source, folder, "single")
    files = files.withColumn(
        "layer", F.expr(file_stem("substring_index(below, '/', 1)"))
    )
    if layer is not None:
        files = files.where(F.col("layer") == layer)
    layout = {
        "zoomed": WorldLayout(epsg, tile_size),
        "floating": FloatingLayout(tile_size),
    }[scheme]
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    tiles = ingest_rasters(
        files, catalog, layout, method, multiband=False, pyramid=pyramid
    )
    return band_totals(tiles, *tiles.keys, "z_index").drop("band")


@reads_images
def scenes_to_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    zoom: int = 9,
) -> DataFrame:
    """Ingest scene folders, then summarise every requested polygon at every instant of the served zoom.

    ``output`` is the catalog, and refused polygons go to its table ``refused_polygons``. If its
    latest ingest took the very same files, as after a restart, they aren't ingested again.
    """
    files = read_files(spark, source, "scene_files")
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    step = f"ingest of {fingerprint(files, ['file_path', 'modified_at'])}"
    if (
        next(
            (commit.step for commit in catalog.history() if commit.step != "answers"),
            None,
        )
        != step
    ):
        ingest_scene_folders(
            files, catalog, SENSOR_BANDS, WorldLayout(), timed=True, step=step
        )

    requests_df = read_table(spark, requests or source, "summary_requests").withColumn(
        "zoom", F.lit(zoom)
    )
    deduplicated = DeduplicatedRequests(requests_df, ["layer", "zoom"])
    edges = [edge - _EDGE_TOLERANCE for edge in VEGETATION_THRESHOLDS]
    summaries = summarise_vegetation(
        deduplicated.accepted(),
        catalog.tiles(zoom=zoom),
        ["question", "instant"],
        edges,
    )
    results = checkpoint(deduplicated.hand_out(summaries.where("cells > 0")))
    with catalog.commit("answers") as transaction:
        rejected = results.where("status != 'ok'").selectExpr(
            "request_id", "status AS reason", "polygon"
        )
        transaction.replace("refused_polygons", rejected)
    return results.where("cells > 0").selectExpr(
        "request_id",
        "instant",
        "tiles - empty_tiles AS tiles",
        "cells",
        "score",
        "mean",
        "hist",
    )


def _read_raster_files(
    spark: SparkSession, source: str, folder: str | None, usual: str
) -> DataFrame:
    """Read the files under a folder recursively, adding each file's relative path as ``below``."""
    prefix = resolve_raster_prefix(spark, source, folder, usual)
    files = read_files(spark, source, "raster_files").where(
        F.col("file_path").startswith(prefix)
    )
    return files.withColumn("below", F.expr(f"substr(file_path, {len(prefix) + 1})"))

"""Jobs that render tiles, serve map tile requests and estimate tile demand."""

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.colors import GREENS, HIGH_CONTRAST, ColorRamp
from verdigrid.functions.sql import with_exprs
from verdigrid.operators.algebra import compute_ndvi_tiles, compute_quantile_breaks
from verdigrid.operators.cover import join_tiles
from verdigrid.operators.demand import estimate_monthly_working_set
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.render import (
    color_by_ramps,
    build_legends,
    render_ndvi,
    render_true_color,
)
from verdigrid.operators.sheets import build_geotiff_sheets
from verdigrid.operators.skew import lookup_join
from verdigrid.sources.tables import read_table, read_tiles
from verdigrid.storage.images import write_images
from verdigrid.storage.outputs import write_parquet, write_table
from verdigrid.storage.scratch import (
    checkpoint,
    materialize_with_stats,
    resolve_output_folder,
)
from verdigrid.tiles import POSITION_KEY, TileSet


def serve_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    ramp: str = GREENS,
) -> DataFrame:
    """Serve the tile's NDVI as a coloured PNG for every map tile request without a timestamp.

    Each tile is rendered once and written to ``images``. ``responses`` holds the image for every
    matched request, and ``missing`` lists the unmatched requests.
    """
    requests = (
        read_table(spark, source, "tile_requests")
        .where("time_ms IS NULL")
        .drop("time_ms")
    )
    return _serve_tile_requests(
        requests, read_tiles(spark, catalog or source, "red", "nir"), ramp, output
    )


def serve_timed_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    ramp: str = GREENS,
) -> DataFrame:
    """Serve every timestamped map tile request from the tile at that exact instant; outputs match :func:`serve_tiles`."""
    requests = read_table(spark, source, "tile_requests").where("time_ms IS NOT NULL")
    return _serve_tile_requests(
        requests,
        read_tiles(spark, catalog or source, "red", "nir", timed=True),
        ramp,
        output,
    )


def export_png_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    ramp: str = HIGH_CONTRAST,
) -> DataFrame:
    """Pre-render the NDVI of every tile to ``layer/zoom/x/y.png`` files."""
    images = render_ndvi(
        merge_tiles(read_tiles(spark, source, "red", "nir")), ColorRamp.parse(ramp)
    )
    images = checkpoint(images.select(*POSITION_KEY, "file_path", "rgba", "png"))
    write_images(images, resolve_output_folder(spark, output))
    return images


def export_geotiffs(
    spark: SparkSession, source: str, output: str | None = None, sheet_cells: int = 512
) -> DataFrame:
    """Stitch every layer's tiles into GeoTIFF sheets of up to ``sheet_cells`` per side, as ``layer/zoom/x_y.tif``."""
    sheets = checkpoint(
        build_geotiff_sheets(merge_tiles(read_tiles(spark, source)), sheet_cells)
    )
    files = with_exprs(
        sheets, file_path="concat(layer, '/', zoom, '/', sheet_x, '_', sheet_y, '.tif')"
    )
    write_images(files, resolve_output_folder(spark, output), "content")
    return sheets


def classify_colors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Colour NDVI with each user-defined ramp, write the tiles to ``colored``, and return every layer's legends."""
    breaks = read_table(spark, source, "color_breaks")
    colored = color_by_ramps(
        compute_ndvi_tiles(
            merge_tiles(read_tiles(spark, catalog or source, "red", "nir"))
        ),
        breaks,
    )
    saved_df = write_table(
        colored.frame,
        f"{resolve_output_folder(spark, output)}/colored",
        ["ramp"],
        colored.tile_cells,
    )
    return build_legends(colored.with_frame(saved_df), breaks)


def true_color_tiles(
    spark: SparkSession, source: str, low: float = 2.0, high: float = 98.0
) -> DataFrame:
    """Render true-colour tiles, stretching each layer's bands between the percentiles ``low`` and ``high``."""
    return render_true_color(
        merge_tiles(read_tiles(spark, source, "red", "green", "blue")), low, high
    )


def approx_color_breaks(
    spark: SparkSession, source: str, accuracy: int = 1000
) -> DataFrame:
    """Derive colour breaks for each layer from its NDVI deciles, with a rank error of at most 1 / ``accuracy``."""
    tiles = compute_ndvi_tiles(merge_tiles(read_tiles(spark, source, "red", "nir")))
    return compute_quantile_breaks(tiles, 10, accuracy).withColumnRenamed(
        "step", "decile"
    )


def approx_tile_working_set(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct tiles requested, for sizing a tile cache."""
    return estimate_monthly_working_set(read_table(spark, source, "tile_requests"))


def _serve_tile_requests(
    requests: DataFrame, tiles: TileSet, ramp: str, output: str | None
) -> DataFrame:
    output_folder = resolve_output_folder(requests.sparkSession, output)
    join_keys = requests.drop("request_id", "received_at").columns
    images = render_ndvi(
        join_tiles(requests.select(*join_keys).distinct(), tiles, join_keys),
        ColorRamp.parse(ramp),
    )
    images = materialize_with_stats(
        images.select(*join_keys, "file_path", "rgba", "tile_mean", "png")
    )
    write_images(images.frame, f"{output_folder}/images")

    distinct_requests = checkpoint(requests.select("request_id", *join_keys).distinct())
    results = lookup_join(distinct_requests, images, join_keys, ["request_id"], "left")
    write_parquet(
        results.where("png IS NOT NULL").select("request_id", "file_path", "png"),
        f"{output_folder}/responses",
    )
    write_parquet(
        results.where("file_path IS NULL").select("request_id", *join_keys),
        f"{output_folder}/missing",
    )
    return results.selectExpr(
        "request_id", "file_path IS NOT NULL AS found", "rgba", "tile_mean", "png"
    )

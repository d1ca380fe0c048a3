"""Jobs that process the boundaries, imagery and weather of user-drawn fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.cells import VEGETATION_THRESHOLDS
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.layout import WorldLayout
from verdigrid.operators.cover import KeyIndex, mask_tiles, compute_tile_cover
from verdigrid.operators.coverage import PolygonOverlay, compute_acreage
from verdigrid.operators.fields import (
    find_field_overlaps,
    with_previous_reading,
    with_weather,
)
from verdigrid.operators.nearby_weather import (
    aggregate_daily_reports,
    estimate_weather,
    compute_field_centres,
)
from verdigrid.operators.scenes import select_best_scenes
from verdigrid.operators.zonal import (
    SERIES_KEY,
    compute_field_readings,
    summarise_fields_with_overall,
    find_lowest_ndvi_fields,
    compute_yearly_percentiles,
)
from verdigrid.sources.polygons import build_field_rings, read_fields, with_features
from verdigrid.sources.tables import TABLE_LAYOUT, read_table, read_tiles
from verdigrid.sources.weather import COMPACT_WEATHER_EXPR, READING_PATHS, parse_weather
from verdigrid.storage.outputs import write_parquet, write_table
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.tiles import POSITION_KEY


def polygons_to_geojson(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert field vertices to the GeoJSON Features used by summary requests, written as JSON lines to ``features``."""
    features_df = with_features(
        build_field_rings(read_table(spark, source, "field_vertices"))
    )
    features_df = checkpoint(
        features_df.selectExpr(
            "field_id", "size(coordinates) AS vertices", "coordinates", "feature"
        )
    )
    features_df.selectExpr("field_id AS id", "feature.*").write.json(
        f"{resolve_output_folder(spark, output)}/features"
    )
    return with_exprs(features_df, feature="to_json(feature)")


def field_tile_cover(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """List the stored tiles in each field's bounding box and whether the field covers all, some or none of their cells."""
    tiles = read_tiles(spark, catalog or source)
    coverage_expr = f"CASE inside_cells WHEN 0 THEN 'none' WHEN {tiles.tile_cells} THEN 'all' ELSE 'some' END"
    cover_df = compute_tile_cover(read_fields(spark, source), KeyIndex.of(tiles))
    return cover_df.select(
        "field_id",
        *POSITION_KEY,
        "inside_cells",
        *aliased_exprs(coverage=coverage_expr),
    )


def mask_by_fields(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    by_area: bool = False,
    antimeridian: bool = False,
) -> DataFrame:
    """Clip every layer to every field, masking the cells outside, and write the tiles to ``clipped``.

    By default a cell is inside if its centre is. With ``by_area``, any overlap counts and the ``shares``
    band holds the covered fraction of each cell.
    """
    tiles = read_tiles(spark, catalog or source)
    fields_df = read_fields(spark, source, tiles.layout if antimeridian else None)
    masked_tiles = (
        PolygonOverlay.of(fields_df, tiles).masked()
        if by_area
        else mask_tiles(fields_df, tiles)
    )
    clipped_df = masked_tiles.frame.select(
        "field_id", *POSITION_KEY, "inside_cells", *masked_tiles.bands
    )
    return write_table(
        clipped_df,
        f"{resolve_output_folder(spark, output)}/clipped",
        row_cells=tiles.tile_cells,
    )


def field_acreage(
    spark: SparkSession,
    source: str,
    catalog: str | None = None,
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
    antimeridian: bool = False,
) -> DataFrame:
    """Compute each field's area in hectares, in total and by low, medium and high vegetation.

    Each cell is weighted by the exact fraction of it inside the boundary, so fields of any size can be measured.
    """
    tiles = read_tiles(spark, catalog or source)
    return compute_acreage(
        read_fields(spark, source, tiles.layout if antimeridian else None), tiles, edges
    )


def field_overlaps(
    spark: SparkSession,
    source: str,
    zoom: int = 13,
    tile_size: int = TABLE_LAYOUT.tile_size,
) -> DataFrame:
    """Find overlapping fields whose cells on the given Web Mercator grid would be double-counted."""
    return find_field_overlaps(
        read_fields(spark, source), WorldLayout(tile_size=tile_size), zoom
    )


def best_scene_per_field(spark: SparkSession, source: str) -> DataFrame:
    """Search the scene archive for the least cloudy scene that covers each field entirely."""
    return select_best_scenes(
        read_table(spark, source, "field_vertices"), read_table(spark, source, "scenes")
    )


def summary_across_layers(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """Summarise each field's vegetation on every layer that covers it, with one overall score per field."""
    return summarise_fields_with_overall(
        read_fields(spark, source), read_tiles(spark, catalog or source)
    )


def weakest_fields(
    spark: SparkSession, source: str, catalog: str | None = None, places: int = 10
) -> DataFrame:
    """List the fields with the lowest mean NDVI in each layer, for inspection."""
    return find_lowest_ndvi_fields(
        read_fields(spark, source), read_tiles(spark, catalog or source), places
    )


def field_ndvi_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Build each field's NDVI time series across all satellite passes and write it to ``series``."""
    readings_df = compute_field_readings(
        read_fields(spark, source), read_tiles(spark, catalog or source, timed=True)
    )
    return write_table(
        with_previous_reading(readings_df),
        f"{resolve_output_folder(spark, output)}/series",
    )


def field_weather(
    spark: SparkSession, source: str, catalog: str | None = None, hours: float = 24.0
) -> DataFrame:
    """As-of join each NDVI reading to the field's latest weather report within the preceding ``hours``."""
    readings_df = compute_field_readings(
        read_fields(spark, source), read_tiles(spark, catalog or source, timed=True)
    )
    weather_df = parse_weather(read_table(spark, source, "weather_responses"))
    return with_weather(
        readings_df.select(*SERIES_KEY, "instant", "mean_ndvi"), weather_df, hours
    )


def approx_field_percentiles(
    spark: SparkSession, source: str, catalog: str | None = None, accuracy: int = 200
) -> DataFrame:
    """Estimate yearly NDVI percentiles for each field, with a rank error of at most 1 / ``accuracy``."""
    tiles = read_tiles(spark, catalog or source, timed=True)
    return compute_yearly_percentiles(
        read_fields(spark, source), tiles, (10, 50, 90), accuracy
    )


def weather_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate raw weather responses and extract their four readings.

    Valid responses are written to ``weather`` as compact JSON lines, and rejected ones to ``quarantine``.
    """
    output_dir = resolve_output_folder(spark, output)
    parsed_df = parse_weather(
        read_table(spark, source, "weather_responses")
        .select("response_id", "body")
        .distinct()
    )
    parsed_df = checkpoint(with_exprs(parsed_df, body="IF(ok, NULL, body)"))
    compact_df = with_exprs(parsed_df, compact=f"IF(ok, {COMPACT_WEATHER_EXPR}, NULL)")
    compact_df.where("ok").select("response_id", "compact.*").write.json(
        f"{output_dir}/weather"
    )
    write_parquet(
        parsed_df.where("NOT ok").select("response_id", "reason", "body"),
        f"{output_dir}/quarantine",
    )
    return compact_df.selectExpr(
        "response_id", "ok", *READING_PATHS, "to_json(compact) AS weather_json"
    )


def interpolate_weather(
    spark: SparkSession, source: str, radius: float = 50_000.0, neighbours: int = 5
) -> DataFrame:
    """Estimate each field's weather on days without a report, from the nearest fields within ``radius`` metres."""
    centres_df = compute_field_centres(read_table(spark, source, "field_vertices"))
    reports_df = aggregate_daily_reports(
        parse_weather(read_table(spark, source, "weather_responses"))
    )
    return estimate_weather(centres_df, reports_df, radius, neighbours)

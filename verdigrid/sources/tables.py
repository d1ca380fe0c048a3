"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from verdigrid.functions.geodesy import EPSG_WEB_MERCATOR
from verdigrid.layout import WorldLayout
from verdigrid.session import defaults
from verdigrid.sources.trees import Tree
from verdigrid.storage.catalog import Catalog
from verdigrid.storage.files import Location
from verdigrid.tiles import BANDS, WINDOW_COLUMNS, TileSet

_FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP, content BINARY"
_TILE_SCHEMA = "tile_id BIGINT, layer STRING, zoom INT, x INT, y INT"
_TILE_BANDS_SCHEMA = ", ".join(f"{band} ARRAY<INT>" for band in BANDS)
_REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, layer STRING, zoom INT"

SCHEMAS = {
    "scene_files": _FILES_SCHEMA,
    "raster_files": _FILES_SCHEMA,
    "scenes": "scene_id BIGINT, layer STRING, acquired_at TIMESTAMP, cloud_cover DOUBLE, epsg INT,"
    " xmin DOUBLE, ymax DOUBLE, cell_size DOUBLE, n_cols INT, n_rows INT",
    "scan_lines": "scene_id BIGINT, band STRING, line_no INT, cells ARRAY<INT>",
    "layer_tiles": f"{_TILE_SCHEMA}, written_at TIMESTAMP, {_TILE_BANDS_SCHEMA}",
    "timed_tiles": f"{_TILE_SCHEMA}, instant TIMESTAMP, written_at TIMESTAMP, {_TILE_BANDS_SCHEMA}",
    "summary_requests": f"{_REQUEST_SCHEMA}, time_ms BIGINT, polygon STRING",
    "tile_requests": f"{_REQUEST_SCHEMA}, x INT, y INT, time_ms BIGINT",
    "field_vertices": "field_id BIGINT, seq INT, lat DOUBLE, lng DOUBLE",
    "ground_points": "point_id BIGINT, lat DOUBLE, lng DOUBLE, surveyed_at TIMESTAMP, cover STRING",
    "weather_responses": "response_id BIGINT, field_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "color_breaks": "ramp STRING, upper_bound DOUBLE, rgba BIGINT",
}

# Plain tile tables have no layout metadata, so they are assumed to use this grid.
TABLE_LAYOUT = WorldLayout(EPSG_WEB_MERCATOR, 16)

IS_IMAGE = r"file_path RLIKE r'(?i)\.tiff?\z'"

_IMAGE_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``source`` if it ends in ``.parquet``, and otherwise ``<source>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(source, table))


def read_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one row per file from a table, or else from the directory tree ``source`` with paths relative to it.

    A tree is listed on the executors, and its images have a ``uri`` and ``length`` instead of content. File systems
    that PyArrow can't open fall back to Spark's binaryFile source, which reads whole files and skips empty ones.
    """
    if not is_folder_tree(spark, source, table):
        return read_table(spark, source, table)
    tree = Tree.at(spark, source)
    return tree.files(spark) if tree else _load_binary_files(spark, spark.read, source)


def reads_images(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to use Parquet and Arrow batch sizes small enough for rows that contain whole images."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with defaults(spark, _IMAGE_BATCH_SETTINGS):
            return job(spark, *args, **kwargs)

    return wrapper


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a table's new Parquet files, or whole new files if ``source`` is a directory tree."""
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if SCHEMAS[table] == _FILES_SCHEMA and is_folder_tree(spark, source, table):
        return _load_binary_files(spark, reader, source)
    path = _table_path(source, table)
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match the single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.schema(SCHEMAS[table]).parquet(path)


def read_tiles(
    spark: SparkSession, source: str, *bands: str, timed: bool = False
) -> TileSet:
    """Read tiles from a catalog, or from the ``layer_tiles`` or ``timed_tiles`` table. Defaults to all bands."""
    catalog = Catalog(spark, source)
    if catalog.exists():
        tiles = catalog.tiles()
        if tiles.timed != timed or not isinstance(tiles.layout, WorldLayout):
            raise ValueError(
                f"{source} must be a {'space-time' if timed else 'spatial'} catalog on a world grid"
            )
        # Drop extra columns written by the upstream job, which could collide with the downstream job's columns.
        required_columns = {
            *tiles.keys,
            tiles.precedence,
            *WINDOW_COLUMNS,
            *tiles.bands,
        }
        tiles = replace(
            tiles,
            frame=tiles.frame.select(
                *(name for name in tiles.frame.columns if name in required_columns)
            ),
        )
    else:
        df = read_table(spark, source, "timed_tiles" if timed else "layer_tiles")
        tiles = TileSet(df, TABLE_LAYOUT, BANDS, precedence="tile_id")
    return tiles.select_bands(*bands) if bands else tiles


def fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the row count and a checksum as a string, so a restarted job can detect added or removed input rows."""
    digest_expr = f"sum(cast(xxhash64({', '.join(columns)}) AS DECIMAL(38)))"
    return "{} rows with digest {}".format(
        *df.selectExpr("count(*)", digest_expr).first()
    )


def is_folder_tree(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether ``source`` is a directory of raw files rather than a Parquet table of them."""
    return not Location(spark, _table_path(source, table)).exists()


def resolve_raster_prefix(
    spark: SparkSession, source: str, folder: str | None, default_folder: str
) -> str:
    """Return the path prefix of the rasters in ``folder``. Defaults to ``default_folder``, or the root of a tree without it."""
    if folder is None:
        is_default_missing = (
            is_folder_tree(spark, source, "raster_files")
            and not Location(spark, f"{source}/{default_folder}").exists()
        )
        folder = "" if is_default_missing else default_folder
    return f"{folder.strip('/')}/".lstrip("/")


def _table_path(source: str, table: str) -> str:
    source = str(source).rstrip("/")
    return source if source.endswith(".parquet") else f"{source}/{table}.parquet"


def _load_binary_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(str(root))
    )
    prefix = Location(spark, root).qualified().rstrip("/") + "/"
    # Spark pushes filters on this metadata column down to the file listing, but not filters on 'path'.
    path_expr = (
        "url_decode(replace(replace(_metadata.file_path, ':///', ':/'), '+', '%2B'))"
    )
    relative_path_expr = f"substr({path_expr}, {len(prefix) + 1})"
    return files_df.selectExpr(
        f"{relative_path_expr} AS file_path",
        "modificationTime AS modified_at",
        "content",
    )

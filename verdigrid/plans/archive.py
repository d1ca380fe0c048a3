"""Jobs that validate, inventory and calibrate the raw files of an imagery archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.sql import union_all
from verdigrid.operators.scenes import (
    summarise_bands,
    compute_reflectance,
    with_calibration,
)
from verdigrid.sources.rasters import CorruptFileTracker, build_raster_inventory
from verdigrid.sources.scene_folders import (
    IS_METADATA,
    METADATA_TEXT_EXPR,
    QUALITY_BAND,
    SCENE_KEY,
    SENSOR_BANDS,
    audit_folders,
    describe_files,
    extract_folder_times,
    build_quarantine_report,
)
from verdigrid.sources.scene_metadata import DATE_KEY, flat_text, parse_metadata_entries
from verdigrid.sources.tables import IS_IMAGE, read_files, reads_images
from verdigrid.storage.outputs import write_parquet, write_table
from verdigrid.storage.scratch import checkpoint, resolve_output_folder


@reads_images
def audit_scene_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
) -> DataFrame:
    """Check that every scene folder has one readable file per band, matching raster sizes and one metadata file."""
    folders_df = audit_folders(
        describe_files(read_files(spark, source, "scene_files"), bands), bands
    )
    report_df = folders_df.select(
        *SCENE_KEY,
        "n_files",
        "missing",
        "ambiguous",
        "unreadable",
        "same_size",
        "bands_ok",
        "complete",
    )
    return write_table(report_df, f"{resolve_output_folder(spark, output)}/report")


def resolve_scene_band_files(
    spark: SparkSession, source: str, bands: Sequence[str] = SENSOR_BANDS
) -> DataFrame:
    """Resolve each scene's bands and metadata to one file each, or report the number of candidate files."""
    folders_df = audit_folders(
        describe_files(read_files(spark, source, "scene_files"), bands), bands
    )
    entries_df = folders_df.selectExpr(
        *SCENE_KEY, "inline(array_append(bands, metadata))"
    )
    return entries_df.selectExpr(
        *SCENE_KEY, "label AS entry", "files", "file.file_path", "file.raster.problem"
    )


@reads_images
def raster_inventory(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rasters: str | None = None,
) -> DataFrame:
    """Decode every GeoTIFF and list its georeference and per-band statistics.

    Scene folders are read from ``source``. Standalone files are read from ``rasters``, which defaults to ``source``.
    """
    table_paths = {"scene_files": source, "raster_files": rasters or source}
    files_df = union_all(
        read_files(spark, path, table).withColumn("origin", F.lit(table))
        for table, path in table_paths.items()
    )
    images_df = files_df.where(IS_IMAGE)
    return write_table(
        build_raster_inventory(images_df, ["origin", "file_path"]),
        f"{resolve_output_folder(spark, output)}/inventory",
    )


def read_scene_times(
    spark: SparkSession, source: str, key: str = DATE_KEY
) -> DataFrame:
    """Read each scene's timestamp from the first line of its metadata file that sets ``key``."""
    folders_df = extract_folder_times(read_files(spark, source, "scene_files"), key)
    return folders_df.selectExpr(
        *SCENE_KEY,
        "time_status AS status",
        "instant",
        f"{flat_text('metadata.file.text')} AS flat_text",
    )


def scene_metadata_entries(spark: SparkSession, source: str) -> DataFrame:
    """Parse all scene metadata files into one searchable key-value table."""
    files_df = read_files(spark, source, "scene_files").where(IS_METADATA)
    return parse_metadata_entries(
        files_df.selectExpr("file_path", f"{METADATA_TEXT_EXPR} AS text")
    )


@reads_images
def cloud_free_reflectance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
) -> DataFrame:
    """Calibrate scenes to reflectance, mask cloud and fill cells, and return per-band statistics.

    Writes the georeferenced tiles to ``reflectance``, and rejected scenes and corrupt files to ``quarantine``.
    """
    files_df = read_files(spark, source, "scene_files")
    output_dir = resolve_output_folder(spark, output)
    folders_df = audit_folders(describe_files(files_df, [*bands, QUALITY_BAND]), bands)
    folders_df = checkpoint(with_calibration(folders_df, bands).drop("metadata"))
    corrupt_file_tracker = CorruptFileTracker(files_df)
    tiles = compute_reflectance(
        files_df, folders_df.where("reason IS NULL"), bands, corrupt_file_tracker
    )
    reflectance_df = write_table(
        tiles.frame, f"{output_dir}/reflectance", row_cells=tiles.tile_cells
    )
    write_parquet(
        build_quarantine_report(folders_df, corrupt_file_tracker),
        f"{output_dir}/quarantine",
    )
    return summarise_bands(reflectance_df, bands)

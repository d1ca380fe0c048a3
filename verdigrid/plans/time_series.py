"""Jobs that analyse time series across the satellite passes of space-time layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.cells import VEGETATION_THRESHOLDS
from verdigrid.functions.dates import utc_day
from verdigrid.functions.sql import aliased_exprs
from verdigrid.operators.composites import (
    build_max_ndvi_composite,
    build_median_composite,
)
from verdigrid.operators.histories import (
    class_transitions,
    ndvi_anomalies,
    ndvi_trends,
    seasonal_peaks,
    yearly_change,
)
from verdigrid.operators.parcels import MergeRule, find_parcels
from verdigrid.operators.points import sample_nearest_pass
from verdigrid.operators.time_gaps import fill_ndvi_gaps
from verdigrid.sources.tables import read_table, read_tiles
from verdigrid.storage.catalog import Catalog
from verdigrid.storage.outputs import write_table
from verdigrid.storage.scratch import resolve_output_folder
from verdigrid.tiles import LEVEL_KEY, POSITION_KEY


def sample_at_points(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """Sample the imagery at each ground point from the usable pass nearest to its survey time."""
    tiles = read_tiles(spark, catalog or source, timed=True)
    samples = sample_nearest_pass(
        read_table(spark, source, "ground_points"), tiles, "surveyed_at"
    )
    return samples.select(
        "point_id", *LEVEL_KEY, "gx", "gy", "instant", *tiles.bands, "ndvi"
    )


def vegetation_change(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
) -> DataFrame:
    """Count year-over-year transitions between vegetation classes.

    The per-cell change is written as a catalog, timestamped at the start of the earlier year.
    """
    change_tiles = yearly_change(read_tiles(spark, source, timed=True))
    return class_transitions(
        Catalog(spark, resolve_output_folder(spark, output)).save(change_tiles), edges
    )


def greenest_composite(
    spark: SparkSession, source: str, output: str | None = None, period: str = "quarter"
) -> DataFrame:
    """Write a nearly cloud-free composite per calendar period, taking each cell from its maximum-NDVI pass."""
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(
        build_max_ndvi_composite(read_tiles(spark, source, timed=True), period)
    )
    return saved_tiles.frame.select(
        *POSITION_KEY,
        *aliased_exprs(**{f"{period}_start": utc_day("instant")}),
        "passes",
        *saved_tiles.bands,
    )


def median_composite(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a yearly composite of the median per cell and band, which is robust to clouds and outliers."""
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(
        build_median_composite(read_tiles(spark, source, timed=True), "year")
    )
    return saved_tiles.frame.select(
        *POSITION_KEY,
        *aliased_exprs(image_year=f"year({utc_day('instant')})"),
        "passes",
        *saved_tiles.bands,
    )


def ndvi_trend(spark: SparkSession, source: str, min_readings: int = 3) -> DataFrame:
    """Fit a linear trend to each cell's NDVI, as change per year, to show where vegetation is rising or falling."""
    return ndvi_trends(read_tiles(spark, source, timed=True), min_readings)


def ndvi_anomaly(
    spark: SparkSession, source: str, threshold: float = 2.0, min_readings: int = 8
) -> DataFrame:
    """Flag readings that are outliers in their cell's history, such as vegetation damage or undetected cloud."""
    return ndvi_anomalies(
        read_tiles(spark, source, timed=True), threshold, min_readings
    )


def fill_time_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a gap-filled NDVI cube, filling cloudy and missing cells from the preceding and following passes."""
    saved_tiles = Catalog(spark, resolve_output_folder(spark, output)).save(
        fill_ndvi_gaps(read_tiles(spark, source, timed=True))
    )
    return saved_tiles.frame.drop("z_index")


def segment_parcels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: float = 0.08,
    min_cells: int = 8,
) -> DataFrame:
    """Segment candidate field outlines by merging neighbouring cells with similar seasonal NDVI profiles.

    Parcels merge while the RMS difference of their mean seasonal NDVI peaks is at most ``threshold``,
    and a parcel smaller than ``min_cells`` merges into its most similar neighbour. Every cell with a
    reading is assigned to exactly one parcel; the parcels are written to ``parcels``.
    """
    regions = find_parcels(
        seasonal_peaks(read_tiles(spark, source, timed=True)),
        MergeRule(threshold, min_cells),
    )
    outlines = regions.outlines().selectExpr(
        *LEVEL_KEY, "gx", "gy", "shore AS perimeter", "outline"
    )
    region_stats = regions.measures().withColumnRenamed("mean", "mean_peak_ndvi")
    parcels = region_stats.join(outlines.hint("merge"), [*LEVEL_KEY, "gx", "gy"])
    return write_table(parcels, f"{resolve_output_folder(spark, output)}/parcels")

"""Jobs that compute zonal statistics for polygon requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.cells import VEGETATION_THRESHOLDS
from verdigrid.functions.sql import union_all, with_exprs
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.quadtree import NODE_KEY
from verdigrid.operators.tallies import (
    BandAggregator,
    CellAggregator,
    VegetationAggregator,
)
from verdigrid.operators.totals import TotalsTree, refresh_totals
from verdigrid.operators.zonal import (
    summarise_requests,
    compute_band_statistics,
    summarise_levels,
)
from verdigrid.sources.polygons import AxisOrder, parse_polygons
from verdigrid.sources.tables import read_table, read_tiles
from verdigrid.storage.catalog import Catalog
from verdigrid.storage.scratch import checkpoint, resolve_output_folder

_SUMMARY_COLUMNS = (
    "request_id",
    "status",
    "tiles",
    "empty_tiles",
    "cells",
    "score",
    "mean",
    "hist",
    "total",
)


def zonal_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    axis_order: AxisOrder = "latlng",
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
    antimeridian: bool = False,
) -> DataFrame:
    """Compute the vegetation score and histogram on the requested layer for every polygon request without a timestamp.

    Writes one JSON line per accepted polygon to ``responses``, and rejected polygons to ``quarantine``. If the
    catalog has precomputed ``vegetation_totals``, only the tiles on the polygon boundaries are read.
    """
    requests = read_table(spark, source, "summary_requests").where("time_ms IS NULL")
    tiles = read_tiles(spark, catalog or source)
    totals_tree = TotalsTree.stored(
        Catalog(spark, catalog or source), tiles, VegetationAggregator(edges)
    )
    results = summarise_requests(
        requests,
        totals_tree or tiles,
        axis_order=axis_order,
        edges=edges,
        antimeridian=antimeridian,
    )
    return _write_responses(results, output)


def timed_zonal_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    axis_order: AxisOrder = "latlng",
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
    antimeridian: bool = False,
) -> DataFrame:
    """Summarise every timestamped polygon request from the tiles at that exact instant.

    Reads and writes the same way as ``zonal_summary``.
    """
    requests = read_table(spark, source, "summary_requests").where(
        "time_ms IS NOT NULL"
    )
    tiles = read_tiles(spark, catalog or source, timed=True)
    totals_tree = TotalsTree.stored(
        Catalog(spark, catalog or source), tiles, VegetationAggregator(edges)
    )
    results = summarise_requests(
        requests,
        totals_tree or tiles,
        axis_order=axis_order,
        edges=edges,
        antimeridian=antimeridian,
    )
    return _write_responses(results, output)


def vegetation_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
) -> DataFrame:
    """Store a quadtree of vegetation totals in a catalog, and return each node's summary as a multiscale overview.

    A node is a square of 2 ** ``shift`` tiles per side. If the source is a catalog, only the partitions written
    since the last run are read. Otherwise it is a folder with both tile tables, which are first merged into the
    catalogs ``spatial`` and ``timed``.
    """
    return union_all(
        _refresh_totals_overview(catalog, VegetationAggregator(edges))
        for catalog in _get_or_create_catalogs(spark, source, output)
    )


def band_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store a quadtree of band totals in a catalog, and return each node's count, range, mean and deviation per band.

    These totals let ``zonal_band_stats`` read only the tiles on a polygon boundary. See
    ``vegetation_totals`` for the node layout and supported sources.
    """
    overviews = []
    for catalog in _get_or_create_catalogs(spark, source, output):
        aggregator = BandAggregator(catalog.tiles().bands)
        overviews.append(
            aggregator.by_band(
                _refresh_totals_overview(catalog, aggregator), "kind", *NODE_KEY
            )
        )
    return union_all(overviews)


def layer_summaries(
    spark: SparkSession, source: str, edges: Sequence[float] = VEGETATION_THRESHOLDS
) -> DataFrame:
    """Compute the vegetation score and histogram for each layer and zoom, plus a grand total.

    These are the baseline for comparing a polygon's statistics. The grand total row has a null layer and zoom.
    """
    return summarise_levels(merge_tiles(read_tiles(spark, source, "red", "nir")), edges)


def zonal_band_stats(
    spark: SparkSession,
    source: str,
    catalog: str | None = None,
    axis_order: AxisOrder = "latlng",
) -> DataFrame:
    """Compute per-band statistics inside the polygon, excluding its holes, for every request without a timestamp.

    If the catalog has precomputed ``band_totals``, only the tiles on the polygon boundaries are read.
    """
    requests = read_table(spark, source, "summary_requests").where("time_ms IS NULL")
    tiles = read_tiles(spark, catalog or source)
    totals_tree = TotalsTree.stored(
        Catalog(spark, catalog or source), tiles, BandAggregator(tiles.bands)
    )
    return compute_band_statistics(requests, totals_tree or tiles, axis_order)


def polygons_from_geojson(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    axis_order: AxisOrder = "latlng",
    fail_fast: bool = False,
) -> DataFrame:
    """Validate the polygon of every request and return it as a closed ring.

    Rejected polygons are written to ``quarantine``, or fail the job if ``fail_fast`` is set.
    """
    requests = (
        read_table(spark, source, "summary_requests")
        .select("request_id", "polygon")
        .distinct()
    )
    parsed = checkpoint(
        parse_polygons(requests, axis_order=axis_order).selectExpr(
            "request_id",
            "status",
            "ring.lat AS lats",
            "ring.lng AS lngs",
            "IF(ring IS NULL, polygon, NULL) AS polygon",
        )
    )
    rejected = parsed.where("status != 'ok'").selectExpr(
        "request_id", "status AS reason", "polygon"
    )
    if fail_fast and (first_rejected := rejected.first()):
        raise ValueError(
            f"The polygon of request {first_rejected.request_id} is refused: {first_rejected.reason}"
        )
    rejected.write.parquet(f"{resolve_output_folder(spark, output)}/quarantine")
    return parsed.drop("polygon")


def _get_or_create_catalogs(
    spark: SparkSession, source: str, output: str | None
) -> list[Catalog]:
    """Return the catalog at ``source`` if it exists, or create spatial and timed catalogs from its merged tile tables."""
    if (source_catalog := Catalog(spark, source)).exists():
        return [source_catalog]
    output_folder = resolve_output_folder(spark, output)
    catalogs = [
        Catalog(spark, f"{output_folder}/{kind}") for kind in ("spatial", "timed")
    ]
    for catalog, timed in zip(catalogs, (False, True)):
        catalog.save(merge_tiles(read_tiles(spark, source, timed=timed)))
    return catalogs


def _refresh_totals_overview(catalog: Catalog, aggregator: CellAggregator) -> DataFrame:
    """Refresh a catalog's totals and return the statistics for every node."""
    refresh_totals(catalog, aggregator)
    tiles = catalog.tiles()
    time_ms_expr = "time_ms" if tiles.timed else "bigint(NULL)"
    nodes = with_exprs(
        catalog.read(aggregator.table), kind=f"'{tiles.kind}'", time_ms=time_ms_expr
    )
    return nodes.groupBy("kind", *NODE_KEY).agg(*aggregator.figures())


def _write_responses(results: DataFrame, output: str | None) -> DataFrame:
    output_folder = resolve_output_folder(results.sparkSession, output)
    results = checkpoint(results)
    responses = results.where("reason IS NULL").selectExpr(
        "request_id", "total", "hist AS histogram"
    )
    responses.write.json(f"{output_folder}/responses", ignoreNullFields=False)
    results.where("reason IS NOT NULL").select(
        "request_id", "reason", "polygon"
    ).write.parquet(f"{output_folder}/quarantine")
    return results.select(*_SUMMARY_COLUMNS)

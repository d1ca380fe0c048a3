"""Zonal statistics: aggregates of the cells inside polygons, computed for whole polygon tables at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.cells import VEGETATION_THRESHOLDS, build_bin_conditions, ndvi
from verdigrid.functions.dates import utc_day
from verdigrid.functions.sql import double_literal, aliased_exprs, union_all, with_exprs
from verdigrid.layout import MAX_ZOOM
from verdigrid.operators.cover import (
    KeyIndex,
    explode_covered_cells,
    covered_tiles,
    inside_cells,
    estimate_max_pairs,
    with_tile_box,
)
from verdigrid.operators.quadtree import Outlines
from verdigrid.operators.skew import lookup_join
from verdigrid.operators.tallies import (
    BandAggregator,
    CellAggregator,
    VegetationAggregator,
)
from verdigrid.operators.totals import TotalsTree
from verdigrid.sources.polygons import AxisOrder, cut_at_antimeridian, parse_polygons
from verdigrid.storage.catalog import prune_to_boxes
from verdigrid.storage.scratch import materialize_with_stats
from verdigrid.tiles import LEVEL_KEY, TileSet

SERIES_KEY = ("field_id", *LEVEL_KEY)

# Break-even point: scanning this many cells takes about as long as the overhead of building a TotalsTree.
DIRECT_CELLS = 1 << 25


class DeduplicatedRequests:
    """Polygon requests deduplicated into distinct queries, so that each query is computed once."""

    def __init__(
        self,
        requests: DataFrame,
        terms: Sequence[str],
        axis_order: AxisOrder = "latlng",
        holes: bool = False,
    ) -> None:
        """Deduplicate ``requests`` on ``polygon`` and the ``terms`` columns, which must include layer and zoom."""
        digest = f"unhex(sha2(to_json(struct({', '.join(terms)}, polygon)), 256))"
        self._requests = with_exprs(requests, digest=digest)
        self._terms = list(terms)
        distinct_df = self._requests.select("digest", *terms, "polygon").distinct()
        parsed_df = parse_polygons(distinct_df, axis_order=axis_order, holes=holes)
        # Checkpointing keeps the generated IDs stable; they are cheaper to group cells by than digests.
        parsed_df = with_exprs(
            parsed_df,
            question="monotonically_increasing_id()",
            polygon="IF(ring IS NULL, polygon, NULL)",
        )
        materialized = materialize_with_stats(parsed_df, ranged=LEVEL_KEY)
        self._parsed = materialized.frame
        self._levels = materialized.in_range

    def narrow(self, tiles: TileSet) -> TileSet:
        """Filter tiles to the range of requested layers and zooms."""
        return tiles.where(self._levels)

    def accepted(self) -> DataFrame:
        """Return the ID (``question``), ``terms`` columns and ``ring`` of each query with a valid polygon and zoom."""
        valid_df = self._parsed.where(
            f"status = 'ok' AND zoom BETWEEN 0 AND {MAX_ZOOM}"
        )
        return valid_df.select("question", *self._terms, "ring")

    def hand_out(self, results_df: DataFrame) -> DataFrame:
        """Join every ``request_id`` to its ``terms`` columns, polygon ``status`` and query results, if any.

        Rejected requests also keep their ``polygon`` text.
        """
        query_results_df = self._parsed.drop("ring").join(
            results_df, "question", "left"
        )
        request_keys_df = self._requests.select("request_id", "digest").distinct()
        return lookup_join(
            request_keys_df, query_results_df, ["digest"], ["request_id"]
        ).drop("digest", "question")


def summarise_vegetation(
    polygons: DataFrame,
    tiles: TileSet,
    group_cols: Sequence[str],
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
) -> DataFrame:
    """Compute :class:`VegetationAggregator` metrics inside polygons, grouped by polygon and tile ``group_cols``.

    This scans every inside cell, which suits fields. A :class:`TotalsTree` is cheaper for large polygons.
    """
    return VegetationAggregator(edges).summarise(
        inside_cells(polygons, tiles.select_bands("red", "nir")), group_cols
    )


def summarise_levels(
    tiles: TileSet, edges: Sequence[float] = VEGETATION_THRESHOLDS
) -> DataFrame:
    """Compute :class:`VegetationAggregator` metrics per level of merged tiles, plus a grand total with a null layer."""
    aggregator = VegetationAggregator(edges)
    return (
        aggregator.per_tile(tiles.cells(), LEVEL_KEY)
        .groupingSets([LEVEL_KEY, ()], *LEVEL_KEY)
        .agg(*aggregator.figures())
    )


def summarise_requests(
    requests: DataFrame,
    *catalogs: TotalsTree | TileSet,
    axis_order: AxisOrder = "latlng",
    edges: Sequence[float] = VEGETATION_THRESHOLDS,
    antimeridian: bool = False,
) -> DataFrame:
    """Compute :class:`VegetationAggregator` metrics per request, with ``status`` 'ok', 'empty' or 'bad_polygon'.

    Requests with a ``time_ms`` are routed to the temporal catalog in ``catalogs``, the rest to the spatial one.
    Plain tiles use ``edges`` as histogram bin edges; a :class:`TotalsTree` uses its own. ``total`` is the score
    formatted for display by clients; ``reason`` explains why a polygon was rejected.
    """
    deduplicated = DeduplicatedRequests(requests, [*LEVEL_KEY, "time_ms"], axis_order)
    summaries = []
    for catalog in catalogs:
        tiles = catalog if isinstance(catalog, TileSet) else catalog.tiles
        queries_df = deduplicated.accepted()
        queries_df = (
            queries_df.where("time_ms IS NOT NULL")
            if tiles.timed
            else queries_df.where("time_ms IS NULL").drop("time_ms")
        )
        if antimeridian:
            queries_df = cut_at_antimeridian(queries_df, tiles.layout)
        summaries.append(
            _summarise_queries(
                deduplicated, queries_df, catalog, VegetationAggregator(edges)
            )
        )
    return with_exprs(
        deduplicated.hand_out(union_all(summaries)),
        reason="nullif(status, 'ok')",
        status="CASE WHEN status != 'ok' THEN 'bad_polygon' WHEN cells > 0 THEN 'ok' ELSE 'empty' END",
        **{
            count_col: f"IF(status = 'ok', coalesce({count_col}, 0), NULL)"
            for count_col in ("tiles", "empty_tiles", "cells")
        },
        total="IF(score IS NULL, NULL, format_string('%.2f', score * 100))",
    )


def compute_band_statistics(
    requests: DataFrame, catalog: TotalsTree | TileSet, axis_order: AxisOrder = "latlng"
) -> DataFrame:
    """Compute each band's count, range, mean and standard deviation per valid request, treating inner rings as holes.

    ``catalog`` is either plain tiles or a :class:`TotalsTree` built with a :class:`BandAggregator`.
    """
    deduplicated = DeduplicatedRequests(requests, LEVEL_KEY, axis_order, holes=True)
    aggregator = (
        BandAggregator(catalog.bands) if isinstance(catalog, TileSet) else catalog.tally
    )
    results_df = deduplicated.hand_out(
        _summarise_queries(deduplicated, deduplicated.accepted(), catalog, aggregator)
    )
    return aggregator.by_band(results_df.where("status = 'ok'"), "request_id")


def compute_ndvi_statistics(
    polygons: DataFrame, tiles: TileSet, group_cols: Sequence[str]
) -> DataFrame:
    """Compute NDVI count, mean, range and class fractions inside polygons; all-null groups have 0 ``cells``."""
    bin_conditions = build_bin_conditions(
        "value", [edge / 100 for edge in VEGETATION_THRESHOLDS]
    )
    bin_fractions = ", ".join(
        f"try_divide(count_if({condition}), count(value))"
        for condition in bin_conditions
    )
    agg_exprs = aliased_exprs(
        cells="count(value)",
        mean_ndvi="avg(value)",
        min_ndvi="min(value)",
        max_ndvi="max(value)",
        hist=f"array({bin_fractions})",
    )
    return _extract_ndvi_cells(polygons, tiles).groupBy(*group_cols).agg(*agg_exprs)


def compute_field_readings(fields: DataFrame, tiles: TileSet) -> DataFrame:
    """Run :func:`compute_ndvi_statistics` per field, layer, zoom and (for timed tiles) instant, dropping empty groups."""
    return compute_ndvi_statistics(
        fields, tiles, [*SERIES_KEY, "instant"] if tiles.timed else SERIES_KEY
    ).where("cells > 0")


def summarise_fields_with_overall(fields: DataFrame, tiles: TileSet) -> DataFrame:
    """Summarise each field per layer and zoom with a valid cell, adding the sum of its scores as ``overall_score``."""
    summaries_df = summarise_vegetation(fields, tiles, SERIES_KEY).where("cells > 0")
    return with_exprs(
        summaries_df,
        tiles="tiles - empty_tiles",
        overall_score="sum(score) OVER (PARTITION BY field_id)",
    ).drop("empty_tiles")


def find_lowest_ndvi_fields(fields: DataFrame, tiles: TileSet, limit: int) -> DataFrame:
    """Return the fields with the lowest mean NDVI per layer and zoom. Spark keeps ``limit`` rows per map task."""
    ranked_df = with_exprs(
        compute_field_readings(fields, tiles),
        place="row_number() OVER (PARTITION BY layer, zoom ORDER BY round(mean_ndvi, 9), field_id)",
    )
    return ranked_df.where(f"place <= {int(limit)}").selectExpr(
        *LEVEL_KEY, "place", "field_id", "cells", "mean_ndvi", "hist[0] AS low_share"
    )


def compute_yearly_percentiles(
    fields: DataFrame, tiles: TileSet, percentiles: Sequence[int], accuracy: int
) -> DataFrame:
    """Compute approximate NDVI percentiles per field, layer, zoom and year, with a rank error of 1 / ``accuracy``."""
    cells_df = with_exprs(
        _extract_ndvi_cells(fields, tiles), image_year=f"year({utc_day('instant')})"
    )
    fractions = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    percentiles_df = cells_df.groupBy(*SERIES_KEY, "image_year").agg(
        *aliased_exprs(
            readings="count(value)",
            found=f"percentile_approx(value, array({fractions}), {int(accuracy)})",
        )
    )
    percentile_exprs = {
        f"p{percentile}": f"found[{index}]"
        for index, percentile in enumerate(percentiles)
    }
    return percentiles_df.where("readings > 0").select(
        *SERIES_KEY, "image_year", "readings", *aliased_exprs(**percentile_exprs)
    )


def _summarise_queries(
    deduplicated: DeduplicatedRequests,
    queries_df: DataFrame,
    catalog: TotalsTree | TileSet,
    aggregator: CellAggregator,
) -> DataFrame:
    """Compute the metrics of each query in ``queries_df``; a :class:`TotalsTree` catalog uses its own aggregator.

    For plain tiles, a tree is built over the polygons' area, unless there are so few cells that a direct scan is faster.
    """
    if isinstance(catalog, TotalsTree):
        return catalog.summarise(Outlines.of(queries_df, catalog.tiles.layout)).drop(
            *LEVEL_KEY, "time_ms"
        )
    tiles = prune_to_boxes(
        deduplicated.narrow(catalog),
        with_tile_box(queries_df, catalog.layout, catalog.layout.tile_size),
    )
    index = KeyIndex.of(tiles, dated=tiles.timed)
    if estimate_max_pairs(queries_df, index) * tiles.tile_cells > DIRECT_CELLS:
        polygons = Outlines.of(queries_df, tiles.layout)
        return (
            TotalsTree.around(polygons, tiles, aggregator, index.depth)
            .summarise(polygons)
            .drop(*LEVEL_KEY, "time_ms")
        )
    return aggregator.summarise(
        explode_covered_cells(
            covered_tiles(queries_df, tiles.select_bands(*aggregator.bands), index)
        ),
        ["question"],
    )


def _extract_ndvi_cells(polygons: DataFrame, tiles: TileSet) -> DataFrame:
    return with_exprs(
        inside_cells(polygons, tiles.select_bands("red", "nir")),
        value=ndvi("red", "nir"),
    )

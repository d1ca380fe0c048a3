"""Build a seamless mosaic from overlapping scenes by balancing their brightness and then blending them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.sql import double_literal, aliased_exprs, with_exprs
from verdigrid.operators.components import connected_components
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
    build_patch_ddl,
)
from verdigrid.operators.skew import SkewedKeys, lookup_join
from verdigrid.storage.scratch import checkpoint, materialize_with_stats, scratch_table
from verdigrid.tiles import LEVEL_KEY, TileSet

SCENES_PER_TASK = 500
# A connected component of the overlap graph is solved in one task unless it has more edges than this.
LINKS_PER_TASK = 500_000

_GAIN_KEY = ("layer", "band", "scene_id")
_SAMPLE_PLOT_SIZE = 2
# Maximum absolute error of a log gain compared with the exact solution.
_TOLERANCE = 1e-7
# Within a task, the solver iterates until its corrections are as small as floating-point rounding errors.
_ROUNDING_EPSILON = 1e-15
# Regularisation of each gain towards 1, relative to the scene's overlaps; it anchors the overall brightness.
_PRIOR = 0.01
# Exponent applied to the distance from the scene's edge; higher values narrow the blend along a seam.
_SEAM_SHARPNESS = 6


def with_seam_weights(scenes: TileSet, bands: Sequence[str], feather: int) -> TileSet:
    """Return one tile per scene and position, with ``bands`` and each cell's blend ``weight``.

    ``scenes`` must be resampled and have the extra bands ``source_col`` and ``source_row``. The weight
    rises steeply with distance from the raster's edge and is discounted by the scene's cloud cover, so
    seams run midway through overlaps and favour the clearer scene. It also fades out within
    ``feather`` cells of any no-data, which hides swath edges and scan gaps.
    """
    tile_size = scenes.layout.tile_size
    output_bands = (*bands, "weight")

    def compute_weights(canvases: Iterator[Canvas]) -> Iterator[Record]:
        for block in filter(
            None, (canvas.core(tile_size, feather) for canvas in canvases)
        ):
            scene, (*values, col, row) = block.header, block.cells
            interior_mask, feather_weight = ~np.isnan(values).all(axis=0), np.zeros(
                col.shape
            )
            for _ in range(feather + 1):
                feather_weight += interior_mask
                interior_mask = np.all(
                    [
                        np.roll(interior_mask, shift, axis)
                        for shift in (-1, 0, 1)
                        for axis in (0, 1)
                    ],
                    axis=0,
                )
            edge_distance = (
                np.min([col, scene["n_cols"] - col, row, scene["n_rows"] - row], axis=0)
                + 1
            ) * scene["cell_size"]
            weight = np.where(
                feather_weight > 0,
                feather_weight
                * (edge_distance * scene["clearness"]) ** _SEAM_SHARPNESS,
                np.nan,
            )
            header = scene | {"x": scene["block_x"], "y": scene["block_y"]}
            yield Canvas(
                header, block.col0, block.row0, np.stack([*values, weight])
            ).core(tile_size, 0).patch(output_bands)

    input_bands = (*bands, "source_col", "source_row")
    schema = derive_schema(
        scenes.frame,
        [*LEVEL_KEY, "scene_id"],
        f"x INT, y INT, {build_patch_ddl(output_bands)}",
    )
    weighted_df = map_canvases(
        split_into_block_patches(scenes, tile_size, feather),
        ["scene_id", *BLOCK_KEY],
        input_bands,
        compute_weights,
        schema,
    )
    return TileSet(weighted_df, scenes.layout, output_bands)


def compute_balancing_gains(scenes: TileSet, bands: Sequence[str]) -> DataFrame:
    """Compute the ``gain`` per layer, band and overlapping scene that minimises brightness differences in overlaps."""
    return solve_gains(checkpoint(_compute_brightness_edges(scenes, bands)))


def solve_gains(edges_df: DataFrame, prior: float = _PRIOR) -> DataFrame:
    """Solve least squares for log gains on the overlap graph, using block Jacobi with Chebyshev acceleration.

    Each iteration solves every group of scenes exactly while holding the others fixed. This reduces the
    error by a factor of at least 1 + ``prior``, so the residual bounds the remaining error, and iteration
    stops when that bound is below ``_TOLERANCE``. The grouping affects only the number of iterations;
    one is enough if no edge connects different groups.
    """
    gains = materialize_with_stats(
        with_exprs(_assign_solver_groups(edges_df), guess="0D", earlier="0D")
    )
    schema = derive_schema(
        gains.frame,
        [*_GAIN_KEY, "lane", "guess", "earlier"],
        "log_gain DOUBLE, residual DOUBLE",
    )
    for weight in _chebyshev_weights(1 / (1 + prior)):
        neighbours_df = gains.frame.selectExpr(
            "layer",
            "band",
            "scene_id AS partner",
            "lane AS partner_lane",
            "guess AS partner_gain",
        )
        terms_df = lookup_join(edges_df, gains, _GAIN_KEY, ["partner"])
        terms_df = lookup_join(
            terms_df,
            replace(gains, frame=neighbours_df),
            ["layer", "band", "partner"],
            ["scene_id"],
        )
        # Neighbours in other groups are held fixed and aggregated into one term per scene.
        terms_df = terms_df.groupBy(
            *_GAIN_KEY,
            "lane",
            "guess",
            "earlier",
            *aliased_exprs(partner="IF(lane = partner_lane, partner, scene_id)"),
        )
        terms_df = terms_df.agg(
            *aliased_exprs(
                plots="sum(plots)",
                pull="sum(plots * (shortfall + IF(lane = partner_lane, 0, partner_gain)))",
            )
        )
        solved_df = terms_df.groupBy("layer", "band", "lane").applyInPandas(
            lambda pdf: _solve_group(pdf, prior), schema
        )
        solved_df = with_exprs(
            solved_df,
            guess=f"earlier + {double_literal(weight)} * (log_gain - earlier)",
            earlier="guess",
        )
        gains = materialize_with_stats(
            solved_df, keep=scratch_table, residual="max(residual)"
        )
        if (gains.facts["residual"] or 0) / prior < _TOLERANCE:
            break
    # Overlaps determine only the ratios between gains, so centre the log gains to preserve average brightness.
    mean_log_gain_df = gains.frame.groupBy("layer", "band").agg(
        *aliased_exprs(drift="avg(log_gain)")
    )
    joined_df = lookup_join(
        gains.frame, mean_log_gain_df, ["layer", "band"], ["scene_id"]
    )
    return joined_df.selectExpr(*_GAIN_KEY, "exp(log_gain - drift) AS gain")


def blend(scenes: TileSet, bands: Sequence[str], gains_df: DataFrame) -> DataFrame:
    """Compute the weighted mean of the gain-adjusted scenes for each world cell.

    ``sources`` is the number of contributing scenes and ``main_scene`` is the one with the highest weight.
    """
    scene_gains_df = gains_df.groupBy("scene_id").agg(
        *aliased_exprs(
            **{
                f"{band}_gain": f"max(IF(band = '{band}', gain, NULL))"
                for band in bands
            }
        )
    )
    scenes_with_gains = scenes.with_frame(
        lookup_join(scenes.frame, scene_gains_df, ["scene_id"], ["x", "y"], "left")
    )
    mean_exprs = {
        band: f"sum(weight * {band} * coalesce({band}_gain, 1)) / sum(IF({band} IS NULL, NULL, weight))"
        for band in bands
    }
    grouped_cells = scenes_with_gains.world_cells().groupBy(*LEVEL_KEY, "gx", "gy")
    return grouped_cells.agg(
        *aliased_exprs(
            sources="int(count(*))", main_scene="max_by(scene_id, weight)", **mean_exprs
        )
    )


def _compute_brightness_edges(scenes: TileSet, bands: Sequence[str]) -> DataFrame:
    """Build overlap edges with the log brightness ratio of ``partner`` to scene and the number of sample ``plots``.

    On each small sample plot, every scene is compared only with the one that has the lowest ID, which
    gives the same connectivity as comparing all pairs. The median is robust to cloud-covered plots.
    """
    cells_df = with_exprs(
        scenes.select_bands(*bands).world_cells(),
        gx=f"gx div {_SAMPLE_PLOT_SIZE}",
        gy=f"gy div {_SAMPLE_PLOT_SIZE}",
    )
    plot_key = ["layer", "gx", "gy"]
    brightness_df = cells_df.groupBy(*plot_key, "scene_id").agg(
        *aliased_exprs(**{band: f"ln(avg({band}))" for band in bands})
    )
    reference_df = brightness_df.groupBy(*plot_key).agg(
        *aliased_exprs(
            seen="count(*)",
            first="min(scene_id)",
            **{f"first_{band}": f"min_by({band}, scene_id)" for band in bands},
        )
    )
    pairs_df = lookup_join(
        brightness_df, reference_df.where("seen > 1"), plot_key, ["scene_id"]
    ).where("scene_id != first")
    stack_args = ", ".join(f"'{band}', first_{band} - {band}" for band in bands)
    log_ratios_df = pairs_df.selectExpr(
        "layer",
        "scene_id",
        "first",
        f"stack({len(bands)}, {stack_args}) AS (band, gap)",
    )
    edges_df = log_ratios_df.where("gap IS NOT NULL").groupBy(*_GAIN_KEY, "first")
    edges_df = edges_df.agg(
        *aliased_exprs(gap="percentile_approx(gap, 0.5D, 1000)", plots="count(*)")
    )
    bidirectional_expr = "stack(2, scene_id, first, gap, first, scene_id, -gap) AS (scene_id, partner, shortfall)"
    return edges_df.selectExpr("layer", "band", "plots", bidirectional_expr)


def _assign_solver_groups(edges_df: DataFrame) -> DataFrame:
    """Assign each gain to a solver group (``lane``), splitting large layers by connected component."""
    skewed_keys = SkewedKeys.of(
        edges_df.select(*_GAIN_KEY).distinct(), ["layer", "band"], SCENES_PER_TASK
    )
    if not skewed_keys:
        return with_exprs(edges_df.select(*_GAIN_KEY).distinct(), lane="0")
    undirected_df = (
        skewed_keys.members(edges_df)
        .where("scene_id < partner")
        .selectExpr("layer", "scene_id AS a", "partner AS b")
    )
    roots_df = connected_components(
        undirected_df.distinct(), ["layer"]
    ).withColumnRenamed("node", "scene_id")
    endpoints_df = scratch_table(
        edges_df.select(*_GAIN_KEY).join(roots_df, ["layer", "scene_id"], "left")
    )
    oversized_components = SkewedKeys.of(
        endpoints_df, ["layer", "band", "root"], LINKS_PER_TASK
    )
    salted_df = oversized_components.split(
        endpoints_df.distinct(), ["scene_id"], "part"
    )
    return skewed_keys.split(salted_df, ["root", "part"]).select(*_GAIN_KEY, "lane")


def _chebyshev_weights(contraction_factor: float) -> Iterator[float]:
    """Yield each iteration's weight for extrapolating from the estimate two iterations earlier."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - contraction_factor**2 * weight / 4)
        yield weight


def _solve_group(terms_pdf: pd.DataFrame, prior: float) -> pd.DataFrame:
    scenes_pdf = terms_pdf.drop_duplicates("scene_id").sort_values("scene_id")
    scene_idx, partner_idx = (
        np.searchsorted(scenes_pdf["scene_id"], terms_pdf[name])
        for name in ("scene_id", "partner")
    )
    diagonal = np.bincount(scene_idx, terms_pdf["plots"]) * (1 + prior)
    coupling = np.where(scene_idx != partner_idx, terms_pdf["plots"], 0)
    solution = _solve_conjugate_gradient(
        lambda x: diagonal * x - np.bincount(scene_idx, coupling * x[partner_idx]),
        diagonal,
        np.bincount(scene_idx, terms_pdf["pull"]),
    )
    # A group with no edges to other groups does not depend on previous estimates, so its residual is zero.
    residual = abs(solution - scenes_pdf["guess"]) * (scene_idx == partner_idx).any()
    return scenes_pdf[[*_GAIN_KEY, "lane", "guess", "earlier"]].assign(
        log_gain=solution, residual=residual
    )


def _solve_conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` matrix-free, preconditioned by its ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = correction = residual / diagonal
    while np.abs(correction).max() > _ROUNDING_EPSILON:
        matvec_direction = matvec(direction)
        residual_norm_sq = residual @ correction
        step_size = residual_norm_sq / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        correction = residual / diagonal
        direction = correction + (residual @ correction) / residual_norm_sq * direction
    return solution

"""Per-tile partial aggregates that merge, in any order and grouping, into statistics for whole regions."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData

from verdigrid.functions.cells import (
    VEGETATION_THRESHOLDS,
    build_bin_conditions,
    ndvi_percent,
)
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.storage.catalog import BAND_TOTALS_TABLE, TOTALS_TABLE


class CellAggregator(ABC):
    """Base class for aggregating the cells of ``bands``. A catalog stores the resulting totals in ``table``."""

    table: str
    bands: tuple[str, ...]

    @property
    @abstractmethod
    def terms(self) -> list:
        """The parameters that stored totals must have been computed with to be reusable."""

    @abstractmethod
    def per_tile(self, cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Aggregate ``cells`` into totals per tile and ``group_cols``."""

    @abstractmethod
    def combined(self) -> dict[str, str]:
        """Return the aggregate expressions that merge several rows of totals into one."""

    @abstractmethod
    def figures(self) -> list[Column]:
        """Return the aggregate columns that compute summary statistics from tile or node totals."""

    def summarise(self, cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute the summary statistics (:meth:`figures`) of ``cells``, grouped by ``group_cols``."""
        return (
            self.per_tile(cells, group_cols).groupBy(*group_cols).agg(*self.figures())
        )


@dataclass(frozen=True)
class VegetationAggregator(CellAggregator):
    """Summarises NDVI scaled by 100, using ``edges`` as the histogram bin boundaries.

    ``tiles`` counts tiles with a cell inside the polygon, and ``empty_tiles`` those where no such cell is valid.
    ``cells``, ``mean`` and the fractions in ``hist`` are computed over valid cells. ``score`` is the sum of
    the per-tile means, so unlike ``mean`` it grows with the polygon and depends on the tile grid.
    """

    edges: Sequence[float] = VEGETATION_THRESHOLDS

    table = TOTALS_TABLE
    bands = ("red", "nir")

    @property
    def terms(self) -> list:
        return list(self.edges)

    def per_tile(self, cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        bin_exprs = {
            name: f"count_if({condition})"
            for name, condition in zip(
                self._bins, build_bin_conditions("value", self.edges)
            )
        }
        per_tile = _group_by_tile(
            with_exprs(cells, value=ndvi_percent("red", "nir")), group_cols
        )
        per_tile = per_tile.agg(
            *aliased_exprs(cells="count(value)", value_sum="sum(value)", **bin_exprs)
        )
        return with_exprs(
            per_tile,
            tiles="1L",
            empty_tiles="bigint(cells = 0)",
            score="try_divide(value_sum, cells)",
        )

    def combined(self) -> dict[str, str]:
        return {
            name: f"sum({name})"
            for name in (
                "cells",
                "value_sum",
                *self._bins,
                "tiles",
                "empty_tiles",
                "score",
            )
        }

    def figures(self) -> list[Column]:
        bin_fractions = ", ".join(
            f"try_divide(sum({name}), sum(cells))" for name in self._bins
        )
        return aliased_exprs(
            **{
                name: f"sum({name})"
                for name in ("tiles", "empty_tiles", "cells", "score")
            },
            mean="try_divide(sum(value_sum), sum(cells))",
            hist=f"IF(sum(cells) > 0, array({bin_fractions}), NULL)",
        )

    @property
    def _bins(self) -> list[str]:
        return [f"bin{index}" for index in range(len(self.edges) + 1)]


@dataclass(frozen=True)
class BandAggregator(CellAggregator):
    """Summarises each of ``bands`` as a struct named after the band: count, min, max, mean and standard deviation.

    Totals store ``spread``, the sum of squared deviations from their own mean. A plain sum of squares would
    suffer catastrophic cancellation on bright, uniform terrain.
    """

    bands: tuple[str, ...]

    table = BAND_TOTALS_TABLE

    @property
    def terms(self) -> list:
        return list(self.bands)

    def per_tile(self, cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        agg_templates = {
            "cells": "count({0})",
            "min": "min({0})",
            "max": "max({0})",
            "sum": "sum(double({0}))",
            "spread": "var_pop({0}) * count({0})",
        }
        agg_exprs = {
            f"{band}_{name}": template.format(band)
            for band in self.bands
            for name, template in agg_templates.items()
        }
        return _group_by_tile(cells, group_cols).agg(*aliased_exprs(**agg_exprs))

    def combined(self) -> dict[str, str]:
        return {
            f"{band}_{name}": expr
            for band in self.bands
            for name, expr in _pooled_aggregate_exprs(band).items()
        }

    def figures(self) -> list[Column]:
        summary_template = """struct({cells} AS cells, {min} AS value_min, {max} AS value_max,
            try_divide({sum}, {cells}) AS value_mean, sqrt(try_divide({spread}, {cells})) AS value_stddev)"""
        return aliased_exprs(
            **{
                band: summary_template.format(**_pooled_aggregate_exprs(band))
                for band in self.bands
            }
        )

    def by_band(self, summaries: DataFrame, *id_cols: str) -> DataFrame:
        """Unpivot :meth:`figures` output to one row per ``band``, keeping ``id_cols``. A null summary has 0 ``cells``."""
        map_entries = ", ".join(f"'{band}', {band}" for band in self.bands)
        unpivoted = summaries.selectExpr(
            *id_cols, f"explode(map({map_entries})) AS (band, stats)"
        )
        return unpivoted.select(*id_cols, "band", "stats.*").fillna({"cells": 0})


def _group_by_tile(cells: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    return cells.groupBy(*dict.fromkeys([*group_cols, "x", "y"]))


def _pooled_aggregate_exprs(band: str) -> dict[str, str]:
    """Return the aggregate expressions that pool a band's totals across groups.

    For k groups with counts n, sums s and means m, the between-group sum of squares is the sum of n (m - M)^2,
    where M is the grand mean. This equals k (cov(s, m) - M cov(n, m)), and Spark's covariances are numerically
    stable and support partial aggregation before a shuffle.
    """
    count_col = f"{band}_cells"
    sum_col = f"{band}_sum"
    group_mean = f"try_divide({band}_sum, {band}_cells)"
    grand_mean = f"try_divide(sum({sum_col}), sum({count_col}))"
    between_group_ss = f"count({sum_col}) * (covar_pop({sum_col}, {group_mean}) - {grand_mean} * covar_pop({count_col}, {group_mean}))"
    return {
        "cells": f"sum({count_col})",
        "min": f"min({band}_min)",
        "max": f"max({band}_max)",
        "sum": f"sum({sum_col})",
        "spread": f"IF(min({band}_min) = max({band}_max), 0, sum({band}_spread) + greatest({between_group_ss}, 0))",
    }

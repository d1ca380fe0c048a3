"""Tests for the per-band count, sum, min and max of a tile."""

import re

from verdigrid.layout import WorldLayout
from verdigrid.operators.ingest import band_totals
from verdigrid.tiles import TileSet


def test_band_totals_count_zeros_and_skip_empty_bands_in_single_pass(spark):
    rows = [
        (1, [0.0, None, -2.5, 0.25], [None] * 4, None),
        (2, [], [0.0], [None, float("inf"), 1.0]),
    ]
    df = spark.createDataFrame(
        rows, "x INT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, c ARRAY<DOUBLE>"
    )
    totals_df = band_totals(TileSet(df, WorldLayout(), ("a", "b", "c")), "x")
    assert totals_df.columns == [
        "x",
        "band",
        "cells",
        "value_sum",
        "value_min",
        "value_max",
    ]
    assert sorted(totals_df.collect()) == [
        (1, 0, 3, -2.25, -2.5, 0.25),
        (2, 1, 1, 0.0, 0.0, 0.0),
        (2, 2, 2, float("inf"), 1.0, float("inf")),
    ]
    # Higher-order functions do not support codegen, so each one adds an interpreted pass over the cells.
    plan = totals_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"\b(aggregate|filter|transform|zip_with)\(", plan) == [
        "aggregate"
    ]

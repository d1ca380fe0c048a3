"""Tests that Python worker memory stays bounded regardless of how much data a task processes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from verdigrid.functions.arrow import flat_map_records, derive_schema
from verdigrid.operators.patches import Canvas
from verdigrid.operators.warp import _drop_occluded_pieces
from verdigrid.sources.tables import reads_images
from verdigrid.storage.images import write_images
from verdigrid.storage.outputs import write_table
from verdigrid.storage.scratch import checkpoint

MEGABYTE = 1 << 20


def measure_batch_sizes(df):
    return df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size BIGINT",
    )


def test_image_input_batch_size_is_bounded(spark):
    images_df = spark.range(200, numPartitions=1).selectExpr(
        "binary(repeat('x', 65536)) AS content"
    )
    sizes = [
        row.size
        for row in reads_images(lambda _: checkpoint(measure_batch_sizes(images_df)))(
            spark
        ).collect()
    ]
    assert sum(sizes) > 12 * MEGABYTE and max(sizes) < 3 * MEGABYTE


def test_cell_output_batch_size_is_bounded(spark):
    def generate_tiles(_):
        # Trigger Arrow's lazy imports first to exclude them from the measurement.
        pa.array([0])
        tracemalloc.start()
        for _ in range(400):
            yield {"held": tracemalloc.get_traced_memory()[1], "cells": np.ones(4096)}
        tracemalloc.stop()

    single_row_df = spark.range(1, numPartitions=1)
    tiles_df = flat_map_records(
        single_row_df,
        generate_tiles,
        derive_schema(single_row_df, [], "held BIGINT, cells ARRAY<DOUBLE>"),
    )
    count, peak_bytes = tiles_df.selectExpr("count(*)", "max(held)").first()
    assert count == 400 and peak_bytes < 10 * MEGABYTE


def test_tile_input_batch_size_is_bounded(spark, tmp_path):
    tiles_df = spark.range(3000, numPartitions=1).selectExpr(
        "array_repeat(int(id), 1024) AS cells"
    )
    sizes = [
        row.size
        for row in write_table(
            measure_batch_sizes(tiles_df), f"{tmp_path}/sizes"
        ).collect()
    ]
    assert sum(sizes) > 11 * MEGABYTE and max(sizes) < 3 * MEGABYTE


def test_write_images_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    def checked_map_in_arrow(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 3 << 20
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    images_df = spark.range(24, numPartitions=1).selectExpr(
        "string(id) AS file_path", "binary(space(500000)) AS png"
    )
    original_map_in_arrow = type(images_df).mapInArrow
    monkeypatch.setattr(type(images_df), "mapInArrow", checked_map_in_arrow)
    write_images(images_df, str(tmp_path))
    assert [(tmp_path / str(i)).stat().st_size for i in range(24)] == [500_000] * 24


def test_occlusion_tracking_memory_is_bounded():
    pieces = (
        Canvas({"x": i % 500, "y": 0}, 9, 9, np.ones((4, 40, 40))) for i in range(1000)
    )
    tracemalloc.start()
    visible_xs = [piece.header["x"] for piece in _drop_occluded_pieces(pieces, [], 256)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert visible_xs == list(range(500)) and peak_bytes < 3 * MEGABYTE

"""Tests that cropped tiles are downsampled in batches, regardless of their crop window offsets."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from verdigrid.operators import pyramid


def world_cells(x: int, y: int, col0: int, row0: int, cells: np.ndarray) -> dict:
    valid_indices = np.argwhere(~np.isnan(cells).all(axis=0)).tolist()
    return {
        (x * 256 + col0 + col, y * 256 + row0 + row): cells[:, row, col]
        for row, col in valid_indices
    }


def test_tiles_with_different_crop_windows_are_downsampled_in_batches(monkeypatch):
    rng, tiles, expected = np.random.default_rng(0), [], {}
    for tile_index in range(200):
        zoom = int(rng.integers(2, 11))
        x, y, col0, row0, cols, rows = rng.integers(
            [0] * 4 + [3] * 2, [2**zoom] * 2 + [249] * 2 + [9] * 2
        ).tolist()
        cells = rng.choice([1.0, 2.0, 7.0, np.nan], (2, rows, cols))
        cells[: {0: 2, 1: 1}.get(tile_index % 10, 0)] = np.nan
        bands = {
            "a": None if tile_index % 20 == 1 else cells[0].ravel(),
            "b": cells[1].ravel(),
        }
        tiles.append(
            {
                "zoom": zoom,
                "x": x,
                "y": y,
                "col0": col0,
                "row0": row0,
                "cols": cols,
                "rows": rows,
            }
            | bands
        )
        for level, means in brute_force.build_pyramid(
            world_cells(x, y, col0, row0, cells), zoom
        ):
            expected |= {
                (tile_index, level, cell): values
                for cell, values in means.items()
                if 2 <= level < zoom
            }

    halve_spy, actual = Mock(wraps=pyramid._halve), {}
    monkeypatch.setattr(pyramid, "_halve", halve_spy)
    for metadata, values in pyramid._downsample_levels(
        pa.RecordBatch.from_pylist(tiles), ["a", "b"], 256, 2
    ):
        patches = np.split(values, np.cumsum(metadata[-2] * metadata[-1])[:-1], axis=1)
        for (tile_index, level, *origin, cols, rows), patch in zip(
            metadata.T.tolist(), patches
        ):
            means = world_cells(*origin, patch.reshape(2, rows, cols))
            actual |= {(tile_index, level, cell): mean for cell, mean in means.items()}

    assert actual.keys() == expected.keys()
    assert np.array([actual[key] for key in expected]) == pytest.approx(
        np.array([*expected.values()]), nan_ok=True
    )
    assert halve_spy.call_count <= 4 * 8

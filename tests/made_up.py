"""Small synthetic test inputs, including deliberately malformed files and text.

The imagery is centered near latitude 0, longitude 0, where block, UTM zone and hemisphere boundaries intersect.
"""

import json
import math
import struct
import zlib
from datetime import timedelta
from itertools import count, product

import numpy as np

from tests.support import BANDS, to_epoch_millis, parse_utc

LAYER = "Süd east=1"
CENTER_TILE = 4096
INSTANTS = [
    parse_utc(text)
    for text in (
        "2022-01-01T00:00:00",
        "2022-03-31T23:59:59.999",
        "2022-04-01T00:00:00",
        "2022-06-01T00:00:00",
        "2022-06-01T00:20:00",
        "2022-06-01T00:40:00",
        "2022-06-01T00:50:00",
        "2022-09-14T10:00:00",
        "2022-12-31T20:00:00",
        "2023-03-01T00:00:00",
        "2023-07-20T09:00:00",
        "2023-10-02T09:00:00",
    )
]


def make_geotiff(
    cells,
    epsg,
    xmin,
    ymax,
    cell_size,
    no_data=None,
    order="<",
    tile=None,
    deflate=False,
    predictor=False,
):
    """Encode a (row, column[, band]) array as a classic TIFF with the image file directory (IFD) at the end."""
    cells = np.atleast_3d(cells)
    rows, cols, bands = cells.shape
    height, width = (tile, tile) if tile else (7, cols)
    body, offsets, byte_counts = b"", [], []
    for top, left in product(range(0, rows, height), range(0, cols, width)):
        block = cells[top : top + height, left : left + width]
        if tile:
            block = np.pad(
                block,
                [(0, tile - block.shape[0]), (0, tile - block.shape[1]), (0, 0)],
                constant_values=77,
            )
        if predictor:
            block = np.diff(block, axis=1, prepend=np.zeros_like(block[:, :1]))
        data = block.astype(cells.dtype.newbyteorder(order)).tobytes()
        data = zlib.compress(data) if deflate else data
        offsets.append(8 + len(body))
        byte_counts.append(len(data))
        body += data
    tags = {
        256: ("I", [cols]),
        257: ("H", [rows]),
        258: ("H", [8 * cells.itemsize] * bands),
        259: ("H", [8 if deflate else 1]),
        277: ("H", [bands]),
        317: ("H", [2 if predictor else 1]),
        339: ("H", ["uif".index(cells.dtype.kind) + 1] * bands),
        33550: ("d", [cell_size, cell_size, 0]),
        33922: ("d", [0, 0, 0, xmin, ymax, 0]),
        34735: ("H", [1, 1, 0, 1, 2048 if epsg == 4326 else 3072, 0, 1, epsg]),
    }
    if tile:
        tags |= {
            322: ("H", [tile]),
            323: ("H", [tile]),
            324: ("I", offsets),
            325: ("I", byte_counts),
        }
    else:
        tags |= {273: ("I", offsets), 278: ("H", [height]), 279: ("I", byte_counts)}
    if no_data is not None:
        tags[42113] = ("B", f"{no_data}\0".encode())
    ifd_entries = b""
    for tag, (code, values) in sorted(tags.items()):
        packed = struct.pack(f"{order}{len(values)}{code}", *values)
        if len(packed) > 4:
            body, packed = body + packed, struct.pack(f"{order}I", 8 + len(body))
        ifd_entries += struct.pack(
            f"{order}HHI4s",
            tag,
            {"B": 2, "H": 3, "I": 4, "d": 12}[code],
            len(values),
            packed,
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HI", 42, 8 + len(body)
    )
    return header + body + struct.pack(f"{order}H", len(tags)) + ifd_entries + bytes(4)


def make_mtl_metadata(date="2022-05-03T10:11:12Z", sun="41.5", newline="\n") -> bytes:
    rescaling = [
        f"    REFLECTANCE_{kind}_BAND_{band} = {band}{scale}"
        for kind, scale in (("MULT", ".0E-05"), ("ADD", "e-3"))
        for band in "2345"
    ]
    lines = [
        "GROUP = ALL",
        f"  FILE_DATE = {date}",
        '  NOTE = "a = é"',
        f"  SUN_ELEVATION = {sun}",
        "  SUN_ELEVATION = 5",
    ]
    return newline.join(
        [
            *lines,
            "  GROUP = SCALE",
            *rescaling,
            "  END_GROUP = SCALE",
            "END_GROUP = ALL",
            "END",
        ]
    ).encode()


def make_scene_files(
    folder,
    shape=(21, 26),
    epsg=32631,
    xmin=163015.0,
    ymax=2985.0,
    cell_size=240.0,
    text=None,
    **tiff_options,
):
    """Return the six files of a complete scene as a mapping of path to content."""
    rng = np.random.default_rng(zlib.crc32(folder.encode()))
    name = folder.split("/")[1]
    files = {f"{folder}/{name}_MTL.txt": text or make_mtl_metadata()}
    qa_flags = rng.choice(np.array([0, 0, 0, 1, 4, 16, 20], np.uint16), shape)
    for band in "4325":
        cells = rng.integers(1, 4000, shape) + 6000 * (qa_flags >= 16)
        cells = np.where(rng.random(shape) < 0.15, 0, cells).astype(np.uint16)
        cells[:4, :5] = 0
        files[f"{folder}/{name}_B{band}.TIF"] = make_geotiff(
            cells, epsg, xmin, ymax, cell_size, 0, **tiff_options
        )
    files[f"{folder}/{name}_BQA.TIF"] = make_geotiff(
        qa_flags, epsg, xmin, ymax, cell_size, 1, **tiff_options
    )
    return files


def make_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {
            "file_path": path,
            "modified_at": parse_utc("2022-05-04")
            + timedelta(minutes=zlib.crc32(path.encode()) % 9999),
            "content": content,
        }
        for path, content in files.items()
    ]


def make_tile_row(
    tile_id, layer=LAYER, zoom=13, x=CENTER_TILE, y=CENTER_TILE, gaps=0.2, **overrides
) -> dict:
    """Build a tile row of random 2x2 cell blocks, including nulls, zeros, values that sum to zero and extremes."""
    rng = np.random.default_rng(abs(tile_id))
    cells = np.kron(rng.integers(100, 5000, (4, 8, 8)), np.ones((2, 2), int)).reshape(
        4, 256
    )
    cells[3] = cells[3] * 3 // 2
    cells[:, 5], cells[:, 6], cells[:, 7], cells[:, 8] = (
        0,
        (-40, 1, 2, 40),
        (-32768, 9, 9, 65535),
        (400, 1, 1, 600),
    )
    bands = {
        name: [None if rng.random() < gaps else value for value in band]
        for name, band in zip(BANDS, cells.tolist())
    }
    written_at = parse_utc("2023-04-01") + timedelta(days=91 * int(rng.integers(-1, 2)))
    return (
        {
            "tile_id": tile_id,
            "layer": layer,
            "zoom": zoom,
            "x": x,
            "y": y,
            "written_at": written_at,
        }
        | bands
        | overrides
    )


def feature(*rings) -> str:
    return json.dumps(
        {
            "type": "Feature",
            "properties": {},
            "geometry": {"type": "Polygon", "coordinates": rings},
        }
    )


def make_weather_body(
    temp="280.5", humidity="60", pressure="1.01e3", clouds="12"
) -> str:
    return f'{{"main":{{"temp":{temp},"humidity":{humidity},"pressure":{pressure}}},"clouds":{{"all":{clouds}}}}}'


def make_bbox_ring(south, west, north, east) -> list[list[float]]:
    return [[south, west], [north, west], [north, east], [south, east]]


RINGS = [
    make_bbox_ring(-0.031, -0.052, 0.047, 0.033),
    make_bbox_ring(-0.031, -0.052, 0.047, 0.033)[::-1],
    [[-0.06, -0.06], [0.061, 0.062], [-0.063, 0.064], [0.065, -0.066], [-0.06, -0.06]],
    [
        [0.07 * math.sin(k / 6.4) * (1 - k % 2 / 2), 0.07 * math.cos(k / 6.4)]
        for k in range(40)
    ],
    make_bbox_ring(0.0001, 0.0001, 0.0002, 0.0002),
    make_bbox_ring(0.001, 0.001, 0.002, 0.002),
    make_bbox_ring(-0.4, -0.5, 0.45, 0.55),
    make_bbox_ring(40.0, 40.0, 40.01, 40.01),
    [[0.01, 0.01]],
    [[0.01, 0.01], [-0.05, -0.02]],
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "scene_files": make_file_rows(_make_all_scene_files()),
        "raster_files": make_file_rows(_make_raster_files()),
        **_make_scene_tables(),
        **_make_tile_tables(),
        **_requests(),
        **_make_ground_tables(),
        "color_breaks": [
            {"ramp": ramp, "upper_bound": bound, "rgba": color}
            for ramp, bound, color in (
                ("it's", 0.2, 7),
                ("it's", -0.5, 7),
                ("wide", 3.0, 0xFFFFFFFF),
                ("wide", 0.0, 0),
            )
        ],
    }


def _make_all_scene_files() -> dict[str, bytes]:
    files = make_scene_files(f"{LAYER}/B", order=">", tile=16, deflate=True)
    files |= make_scene_files(
        f"{LAYER}/a",
        epsg=32730,
        xmin=829_995.0,
        ymax=10_001_005.0,
        cell_size=120.0,
        shape=(30, 45),
    )
    files |= make_scene_files(
        f"{LAYER}/c",
        xmin=164_000.0,
        text=make_mtl_metadata("2022-05-03T23:30:00-02:30", newline="\r\n"),
    )
    files |= make_scene_files(
        "007/wide",
        shape=(9, 530),
        epsg=32640,
        xmin=401_015.0,
        ymax=7_700_015.0,
        cell_size=30.0,
    )
    files |= make_scene_files(
        "007/tall",
        shape=(520, 8),
        epsg=32640,
        xmin=416_015.0,
        ymax=7_714_015.0,
        cell_size=30.0,
    )
    for name in (
        "lacking",
        "doubled",
        "cut",
        "empty",
        "page",
        "sizes",
        "lower",
        "unrated",
        "bare",
        "twice",
    ):
        files |= make_scene_files(f"faulty/{name}", shape=(8, 9))
    for name, text in (
        ("february", make_mtl_metadata("2022-02-30T01:02:03Z")),
        ("night", make_mtl_metadata(sun="-3")),
        ("blank", b"END"),
    ):
        files |= make_scene_files(f"faulty/{name}", shape=(8, 9), text=text)
    files["faulty/doubled/copy of doubled_B5.TIF"] = files[
        "faulty/doubled/doubled_B5.TIF"
    ]
    files["faulty/twice/other_MTL.txt"] = (
        b'END_GROUP = none\r\nA="\r\n\r\n B = +.5e1 \r\nGROUP = G\nC = "7"\nC==1'
    )
    files["faulty/cut/cut_B3.TIF"] = files["faulty/cut/cut_B3.TIF"][:-30]
    files["faulty/empty/empty_B4.TIF"] = b""
    files["faulty/page/page_B2.TIF"] = b"<html>made-up error page</html>"
    files["faulty/sizes/sizes_B2.TIF"] = files[f"{LAYER}/B/B_B2.TIF"]
    files["faulty/lower/lower_B4.tif"] = files.pop("faulty/lower/lower_B4.TIF")
    for path in (
        "lacking/lacking_B2.TIF",
        "unrated/unrated_BQA.TIF",
        "bare/bare_MTL.txt",
    ):
        del files[f"faulty/{path}"]
    return files


def _make_raster_files() -> dict[str, bytes]:
    rng = np.random.default_rng(2)

    def make_cells(dtype, *shape):
        return rng.integers(-3 if dtype != "u1" else 0, 9, shape).astype(dtype)

    float_cells = np.where(
        rng.random((12, 15, 2)) < 0.2,
        np.nan,
        make_cells("f4", 12, 15, 2) / np.float32(10),
    ).astype("f4")
    return {
        "multiband/a.v2.TIF": make_geotiff(
            float_cells, 4326, -0.0171, 0.0133, 0.0025, "0.1", ">"
        ),
        "multiband/a.v2.tif": make_geotiff(
            make_cells("u1", 5, 5, 4), 4326, 1.0, 1.0, 0.01
        ),
        "multiband/b Süd.tiff": make_geotiff(
            make_cells("i2", 20, 18, 3),
            32719,
            300_100.0,
            4_000_000.0,
            10_000.0,
            -3,
            tile=16,
        ),
        "multiband/blank.tif": make_geotiff(
            np.zeros((4, 4, 2), "u1"), 3857, 0.0, 0.0, 100.0, 0
        ),
        "multiband/broken.tif": b"II*\0\xff\xff\0\0",
        "single/one.tif": make_geotiff(
            make_cells("u1", 14, 11, 2), 3857, -1234.5, 987.6, 210.0, deflate=True
        ),
        "single/One": make_geotiff(
            make_cells("i2", 9, 9), 32633, 500_015.0, 6_000_015.0, 1.0, 0
        ),
        "single/set.v1/0 bad.tif": b"",
        "single/set.v1/1.tif": make_geotiff(
            make_cells("f4", 10, 12), 32633, 500_015.0, 6_000_015.0, 240.0, -1
        ),
        "single/set.v1/2.tif": make_geotiff(
            make_cells("f4", 19, 22), 32633, 499_055.0, 6_000_495.0, 120.0, 2
        ),
    }


def _make_scene_tables() -> dict[str, list[dict]]:
    columns = (
        "scene_id",
        "layer",
        "acquired_at",
        "cloud_cover",
        "epsg",
        "xmin",
        "ymax",
        "cell_size",
        "n_cols",
        "n_rows",
    )
    scenes = [
        (5, LAYER, INSTANTS[0], 10.0, 32631, 156_000.0, 9_000.0, 480.0, 40, 38),
        (6, LAYER, INSTANTS[1], 10.0, 32730, 824_015.0, 10_009_015.0, 480.0, 41, 39),
        (4, LAYER, None, 10.0, 32631, 156_000.0, 9_000.0, 480.0, 40, 38),
        (3, LAYER, INSTANTS[2], None, 32631, 165_000.0, 1_200.0, 300.0, 7, 6),
        (8, "wide", INSTANTS[2], 0.0, 32640, 401_015.0, 7_700_015.0, 120.0, 515, 3),
        (9, "wide", None, None, 32640, 401_015.0, 7_700_015.0, 240.0, 2, 514),
        (10, "wide", None, 5.0, 32601, 401_015.0, 1_000_015.0, 240.0, 1, 1),
    ]
    scenes, rng, scan_lines = (
        [dict(zip(columns, scene)) for scene in scenes],
        np.random.default_rng(3),
        [],
    )
    for scene in scenes:
        for band, line_no in product(
            {4: "", 3: "435", 5: "43257"}.get(scene["scene_id"], "4325"),
            range(scene["n_rows"]),
        ):
            cells = [
                None if rng.random() < 0.1 else int(rng.integers(-50, 9000))
                for _ in range(scene["n_cols"])
            ]
            num_copies = int(rng.choice([0, 1, 1, 1, 1, 1, 1, 3])) if line_no else 1
            scan_lines += [
                {
                    "scene_id": scene["scene_id"],
                    "band": band,
                    "line_no": line_no,
                    "cells": cells,
                }
            ] * num_copies
    return {"scenes": scenes, "scan_lines": scan_lines}


def _make_tile_tables() -> dict[str, list[dict]]:
    ids = iter(np.random.default_rng(4).permutation(np.arange(-20, 400)).tolist())
    grid_coords = [
        (CENTER_TILE + dx, CENTER_TILE + dy)
        for dx, dy in product(range(-2, 2), range(-2, 2))
        if (dx, dy) != (-1, 0)
    ]
    spatial = [
        make_tile_row(
            next(ids),
            x=x,
            y=y,
            gaps=1 if (x, y) == (CENTER_TILE, CENTER_TILE - 1) else 0.1,
        )
        for x, y in grid_coords
    ]
    spatial += [make_tile_row(next(ids), gaps=0.7) for _ in range(6)]
    spatial += [
        make_tile_row(next(ids), zoom=12, x=2047, y=2047),
        make_tile_row(next(ids), "blank", gaps=1),
    ]
    spatial += [
        make_tile_row(next(ids), "007", 2, x, y, gaps=0)
        for x, y in ((0, 0), (3, 0), (3, 3))
    ]
    spatial += [
        make_tile_row(next(ids), "world", 0, 0, 0),
        make_tile_row(next(ids), "flat", **dict.fromkeys(BANDS, [9] * 256)),
    ]

    temporal_coords = [
        (CENTER_TILE, CENTER_TILE),
        (CENTER_TILE - 1, CENTER_TILE),
        (CENTER_TILE, CENTER_TILE - 1),
    ]
    temporal = [
        make_tile_row(next(ids), x=x, y=y, instant=instant)
        for k, (instant, (x, y)) in enumerate(product(INSTANTS, temporal_coords))
        if k % 7 != 2
    ]
    temporal += [
        make_tile_row(next(ids), instant=INSTANTS[3], gaps=0.6) for _ in range(4)
    ]
    temporal += [
        make_tile_row(next(ids), x=CENTER_TILE + 1, instant=INSTANTS[-1], gaps=1)
    ]
    temporal += [
        make_tile_row(
            next(ids), "raised", 3, 4, 4, instant=instant, written_at=INSTANTS[0]
        )
        for instant in INSTANTS[:2]
    ]
    temporal += [
        make_tile_row(
            next(ids), "raised", 5, 15, 15, instant=INSTANTS[1], written_at=INSTANTS[-1]
        )
    ]
    temporal += [
        make_tile_row(
            next(ids), "late", 1, 1, 0, instant=INSTANTS[1], written_at=INSTANTS[-1]
        )
    ]
    return {
        "layer_tiles": spatial + spatial[:2] * 3,
        "timed_tiles": temporal + temporal[:2] * 3,
    }


def _requests() -> dict[str, list[dict]]:
    ids = count()
    instant_ms = to_epoch_millis(INSTANTS[3])

    def request(layer, zoom, time_ms, **params):
        request_id = next(ids)
        return {
            "request_id": request_id,
            "received_at": INSTANTS[request_id % 3],
            "layer": layer,
            "zoom": zoom,
            "time_ms": time_ms,
        } | params

    world = feature(make_bbox_ring(-85.0511, -180, 85.0511, 180))
    polygons = [
        *map(feature, RINGS),
        feature(RINGS[6], [], RINGS[0], RINGS[5]),
        world,
        *[feature(RINGS[0])] * 5,
    ]
    polygons += [
        None,
        "",
        "[]",
        feature(RINGS[0])[:-3],
        feature(make_bbox_ring(0, 0, 86, 1)),
        feature([[0, 0, 0], [0, 1, 0], [1, 1, 0]]),
    ]
    summary_requests = [
        request(LAYER, 13, time_ms, polygon=polygon)
        for polygon in polygons
        for time_ms in (None, instant_ms)
    ]
    layer_zooms = [
        (LAYER, 12),
        (LAYER, -1),
        (LAYER, 2**31 - 1),
        ("007", 2),
        ("7", 2),
        ("blank", 13),
        ("world", 0),
    ]
    summary_requests += [
        request(layer, zoom, None, polygon=world) for layer, zoom in layer_zooms
    ]
    summary_requests += [
        request(LAYER, 13, time_ms, polygon=world)
        for time_ms in (instant_ms + 1, 2**63 - 1, to_epoch_millis(INSTANTS[-1]))
    ]

    tile_keys = [(LAYER, 13, CENTER_TILE, CENTER_TILE)] * 6 + [
        (name, 13, CENTER_TILE, CENTER_TILE)
        for name in ("blank", "flat", "flat ", "FLAT")
    ]
    tile_keys += [
        ("007", 2, 3, 3),
        (LAYER, 40, -1, 2**31 - 1),
        (LAYER, 13, CENTER_TILE - 1, CENTER_TILE),
    ]
    tile_requests = [
        request(layer, zoom, time_ms, x=x, y=y)
        for layer, zoom, x, y in tile_keys
        for time_ms in (None, instant_ms, -(2**63), instant_ms)
    ]
    return {
        "summary_requests": summary_requests + summary_requests[:3],
        "tile_requests": tile_requests + tile_requests[:5],
    }


def _make_ground_tables() -> dict[str, list[dict]]:
    vertices = [
        {"field_id": field_id, "seq": 3 * seq - 4, "lat": lat, "lng": lng}
        for field_id, ring in enumerate(RINGS)
        for seq, (lat, lng) in reversed(list(enumerate(ring)))
    ]
    rng = np.random.default_rng(5)
    coords = [*(rng.uniform(-0.05, 0.05, (40, 2)).tolist()), *[(-0.02, 0.02)] * 12]
    coords += [
        (0.0, 0.0),
        (None, 1.0),
        (-999.0, -999.0),
        (89.0, 0.0),
        (0.0, 180.0),
        (-85.05, -180.0),
        (math.nan, 0.0),
    ]
    survey_times = [
        *INSTANTS,
        parse_utc("2022-06-01T00:10:00"),
        parse_utc("2022-06-01T00:30:00"),
        parse_utc("2021-01-01"),
        parse_utc("2025-01-01"),
        None,
    ]
    points = [
        {
            "point_id": k,
            "lat": lat,
            "lng": lng,
            "surveyed_at": survey_times[k % len(survey_times)],
            "cover": ("water", "crop", None)[k % 3],
        }
        for k, (lat, lng) in enumerate(coords)
    ]
    bodies = [
        make_weather_body(),
        make_weather_body(temp="-1"),
        make_weather_body(clouds='"3"'),
        make_weather_body("7"),
        make_weather_body()[:-1],
        None,
        "{}",
    ]
    ages = [
        timedelta(0),
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(seconds=-1),
    ]
    weather_responses = [
        {
            "response_id": k,
            "field_id": field_id,
            "fetched_at": instant - age,
            "body": bodies[int(rng.integers(len(bodies)))],
        }
        for k, (field_id, instant, age) in enumerate(
            product((0, 2, None), INSTANTS, ages)
        )
    ]
    return {
        "field_vertices": vertices + vertices[:3],
        "ground_points": points,
        "weather_responses": weather_responses + weather_responses[:4],
    }

"""Read downloaded scenes from ``layer/scene`` folders with one ``*_B<band>.TIF`` per band and a ``*_MTL.txt``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.sources.rasters import (
    CorruptFileTracker,
    decode_pieces,
    prefilter_files,
    join_patches_to_rasters,
    read_raster_header,
    pivot_bands,
)
from verdigrid.sources.scene_metadata import DATE_KEY, with_instant
from verdigrid.tiles import RASTER_COLUMNS

SCENE_KEY = ("layer", "scene")

# Sensor band labels, their column names, and the bit flags of the quality band.
SENSOR_BANDS = ("4", "3", "2", "5")
QUALITY_BAND = "QA"
BAND_NAMES = {"4": "red", "3": "green", "2": "blue", "5": "nir", QUALITY_BAND: "qa"}
FILL_FLAG, CLOUD_FLAG = 1, 16

IS_METADATA = "endswith(file_path, '_MTL.txt')"
METADATA_TEXT_EXPR = f"IF({IS_METADATA}, make_valid_utf8(string(content)), NULL)"


def get_band_names(bands: Sequence[str]) -> tuple[str, ...]:
    """Map band labels to column names using ``BAND_NAMES``, falling back to ``b<label>``."""
    return tuple(BAND_NAMES.get(band, f"b{band}") for band in _validate_bands(bands))


def describe_files(
    files_df: DataFrame,
    bands: Sequence[str] = SENSOR_BANDS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one lightweight row per file.

    Each row has the scene key, the ``entry`` (a band label or 'MTL'), the ``raster`` header or metadata
    ``text``, and any ``passthrough_columns``.
    """
    entry_cases = " ".join(
        f"WHEN endswith(file_path, '_B{band}.TIF') THEN '{band}'"
        for band in _validate_bands(bands)
    )
    file_info_df = with_exprs(
        with_scene_key(files_df),
        entry=f"CASE WHEN {IS_METADATA} THEN 'MTL' {entry_cases} END",
        text=METADATA_TEXT_EXPR,
    )
    header = read_raster_header(files_df, "entry != 'MTL'")
    return file_info_df.select(
        *SCENE_KEY,
        "file_path",
        "modified_at",
        "entry",
        header.alias("raster"),
        "text",
        *passthrough_columns,
    )


def with_scene_key(files_df: DataFrame) -> DataFrame:
    """Add ``layer`` and ``scene`` columns from the first two segments of ``file_path``."""
    return with_exprs(
        files_df,
        layer="split_part(file_path, '/', 1)",
        scene="split_part(file_path, '/', 2)",
    )


def audit_folders(
    file_info_df: DataFrame,
    bands: Sequence[str] = SENSOR_BANDS,
    date_key: str = DATE_KEY,
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate the output of :func:`describe_files` to one row per folder and validate its contents.

    ``bands``, ``quality`` and ``metadata`` hold the count of ``files`` for each entry, plus the ``file``
    if there is exactly one. ``band_fault`` and ``time_fault`` hold the rejection reasons, if any.
    ``extra_aggs`` are additional aggregate expressions. The input may be a streaming DataFrame.
    """
    folders_df = file_info_df.groupBy(*SCENE_KEY).agg(
        *aliased_exprs(
            n_files="count(*)",
            bands=f"array({', '.join(map(_entry_agg_expr, _validate_bands(bands)))})",
            quality=_entry_agg_expr(QUALITY_BAND),
            metadata=_entry_agg_expr("MTL"),
            **extra_aggs,
        )
    )
    folders_df = with_exprs(
        _with_scene_time(folders_df, date_key),
        missing="filter(array_append(bands, metadata), e -> e.files = 0).label",
        ambiguous="filter(array_append(bands, metadata), e -> e.files > 1).label",
        unreadable="filter(bands, e -> e.file.raster.problem IS NOT NULL).label",
        same_size=f"IF(forall(bands, e -> e.file.raster.n_cols IS NOT NULL), forall(bands, e -> {_size_matches_expr('e')}), NULL)",
        has_quality=f"coalesce({_size_matches_expr('quality')}, false)",
    )
    return with_exprs(
        folders_df,
        bands_ok="same_size IS TRUE",
        complete="same_size IS TRUE AND metadata.files = 1",
        band_fault="""CASE
            WHEN exists(bands, e -> e.files = 0) THEN 'missing_band'
            WHEN exists(bands, e -> e.files > 1) THEN 'ambiguous_band'
            WHEN size(unreadable) > 0 THEN 'unreadable_band'
            WHEN NOT same_size THEN 'unequal_sizes' END""",
        time_fault="'metadata_' || nullif(time_status, 'ok')",
    )


def extract_folder_times(files_df: DataFrame, date_key: str = DATE_KEY) -> DataFrame:
    """Compute the ``metadata``, ``instant`` and ``time_status`` of :func:`audit_folders` without opening any images."""
    metadata_df = files_df.where(IS_METADATA).select(
        "file_path", *aliased_exprs(entry="'MTL'", text=METADATA_TEXT_EXPR)
    )
    file_info_df = with_scene_key(
        union_all([metadata_df, files_df.select("file_path")])
    )
    folders_df = file_info_df.groupBy(*SCENE_KEY).agg(
        *aliased_exprs(metadata=_entry_agg_expr("MTL", "struct(text)"))
    )
    return _with_scene_time(folders_df, date_key)


def build_quarantine_report(
    folders_df: DataFrame, damage: CorruptFileTracker
) -> DataFrame:
    """Return the audited folders that have a rejection ``reason``, plus each ``file_path`` with corrupt blocks."""
    rejected_df = folders_df.where("reason IS NOT NULL").select(
        *SCENE_KEY, "reason", "missing", "ambiguous", "unreadable"
    )
    return union_all([rejected_df, with_scene_key(damage.report("file_path"))])


def with_georeference(folders_df: DataFrame) -> DataFrame:
    """Add ``RASTER_COLUMNS`` from each scene's first band. These values apply to all of its bands."""
    return with_exprs(
        folders_df, **{name: f"bands[0].file.raster.{name}" for name in RASTER_COLUMNS}
    )


def decode_scene_patches(
    files_df: DataFrame,
    scenes_df: DataFrame,
    passthrough_columns: Sequence[str],
    bands: Sequence[str],
    block_size: int,
    border: int = 0,
    damage: CorruptFileTracker | None = None,
) -> DataFrame:
    """Decode accepted scenes into block patches with ``SCENE_KEY``, ``passthrough_columns`` and one column per band.

    A scene's ``bands`` column lists its files for all of the requested bands or for a prefix of them. The
    quality band keeps its raw values because its no-data value is itself a flag.
    """
    slot_cases = " ".join(
        f"WHEN endswith(file_path, '_B{band}.TIF') THEN {slot}"
        for slot, band in enumerate(bands)
    )
    band_files_df = with_scene_key(
        prefilter_files(
            files_df, scenes_df.selectExpr("explode(bands.file.file_path) AS file_path")
        )
    )
    band_files_df = with_exprs(
        band_files_df,
        slot=f"CASE {slot_cases} END",
        as_stored=f"endswith(file_path, '_B{QUALITY_BAND}.TIF')",
    )
    patches_df = decode_pieces(
        band_files_df, [*SCENE_KEY, "slot", "as_stored"], block_size, border, 1, damage
    )
    rasters_df = scenes_df.selectExpr(
        *dict.fromkeys([*SCENE_KEY, *passthrough_columns, "n_cols", "n_rows"]),
        "size(bands) AS slots",
    )
    accepted_df = join_patches_to_rasters(
        patches_df, rasters_df, SCENE_KEY, block_size
    ).where("slot < slots")
    columns_to_drop = {"n_cols", "n_rows"} - set(passthrough_columns)
    return pivot_bands(accepted_df, get_band_names(bands), "slot").drop(
        "slot", "slots", "as_stored", *columns_to_drop
    )


def _entry_agg_expr(
    label: str, file: str = "struct(file_path, modified_at, raster, text)"
) -> str:
    """Build an aggregate that counts a folder's files for an entry and includes the file if there is exactly one."""
    count_expr = f"count_if(entry = '{label}')"
    first_file_expr = f"first(IF(entry = '{label}', {file}, NULL), true)"
    return f"struct('{label}' AS label, {count_expr} AS files, IF({count_expr} = 1, {first_file_expr}, NULL) AS file)"


def _with_scene_time(folders_df: DataFrame, date_key: str) -> DataFrame:
    return with_exprs(
        with_instant(folders_df, "metadata.file.text", date_key),
        time_status="CASE metadata.files WHEN 0 THEN 'no_file' WHEN 1 THEN time_status ELSE 'many_files' END",
    )


def _validate_bands(bands: Sequence[str]) -> Sequence[str]:
    if (
        not bands
        or len(set(bands)) < len(bands)
        or not all(re.fullmatch(r"\w+", band, re.ASCII) for band in bands)
    ):
        raise ValueError(
            f"Bands must be distinct labels of letters and digits, not {list(bands)}"
        )
    return bands


def _size_matches_expr(entry_expr: str) -> str:
    return " AND ".join(
        f"{entry_expr}.file.raster.{dimension} = bands[0].file.raster.{dimension}"
        for dimension in ("n_cols", "n_rows")
    )

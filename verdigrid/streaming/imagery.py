"""Streaming jobs for scene files, multiband files and tiles.

Each job writes its tables to the store at ``output`` and resumes from its checkpoint when rerun with the
same folder. ``every`` sets a trigger interval to keep it running, and ``files_per_batch`` limits the
micro-batch size. Even with late or duplicate rows, the result matches processing all input at once.
Each batch reads and rewrites only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.cells import count_valid_cells
from verdigrid.functions.dates import utc_day
from verdigrid.functions.geodesy import EPSG_WEB_MERCATOR
from verdigrid.functions.sql import aliased_exprs, file_stem, union_all, with_exprs
from verdigrid.functions.zorder import z_index
from verdigrid.layout import WorldLayout
from verdigrid.operators.algebra import compute_ndvi_tiles
from verdigrid.operators.composites import composite_by_max_band
from verdigrid.operators.fields import find_ndvi_drops
from verdigrid.operators.ingest import (
    add_multiband_files,
    band_totals,
    compute_tile_totals,
)
from verdigrid.operators.skew import SkewedKeys, filter_by_keys
from verdigrid.operators.warp import CHUNK_BORDER, CHUNK_SIZE, warp_and_merge
from verdigrid.operators.zonal import SERIES_KEY, compute_ndvi_statistics
from verdigrid.sources.polygons import read_fields
from verdigrid.sources.rasters import CorruptFileTracker
from verdigrid.sources.scene_folders import (
    SCENE_KEY,
    SENSOR_BANDS,
    audit_folders,
    get_band_names,
    describe_files,
    decode_scene_patches,
    with_scene_key,
    with_georeference,
)
from verdigrid.sources.tables import (
    TABLE_LAYOUT,
    is_folder_tree,
    resolve_raster_prefix,
    read_files,
    reads_images,
    stream_table,
)
from verdigrid.sources.trees import Tree
from verdigrid.storage.catalog import Catalog, delete_tiles, prune_to_keys, write_tiles
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.storage.store import Draft, Partition, Store
from verdigrid.streaming.batches import apply_stream
from verdigrid.tiles import POSITION_KEY, RASTER_COLUMNS, TileSet

_TILE_KEY = (*POSITION_KEY, "instant")
# In a streaming query, current_timestamp() is the micro-batch timestamp, so it is stable across replays.
_TODAY = utc_day("current_timestamp()")
# Fields are partitioned by the map tile at this zoom (about 600 km wide) that contains their starting vertex.
_REGION_ZOOM = 6
_YEAR_PARTITION_COLUMNS = ("layer", "region", "year")
# The ``year`` partition value for alerts whose two readings are in different years.
_CROSS_YEAR_PARTITION = "-1"


@reads_images
def stream_scene_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bands: Sequence[str] = SENSOR_BANDS,
    zoom: int = 9,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each scene into a spatiotemporal catalog as soon as its folder is complete, without merging scenes.

    The ``scenes`` table tracks each folder's ``status``: 'waiting', 'ingested' or 'refused'. If a late
    file makes an ingested scene ambiguous, the scene is marked 'refused' and its tiles are deleted. The
    ``damaged`` log table lists files whose corrupt blocks were skipped.

    Files must arrive atomically and remain until their scene is ingested. For a folder tree source, each batch
    processes all changed scene folders and reads images by byte range, splitting large ones across tasks.
    """
    layout = WorldLayout()
    label_cols = (*SCENE_KEY, "zoom", "instant", "ready_at")
    catalog = Catalog(spark, resolve_output_folder(spark, output))

    def ingest_scenes(audit_df: DataFrame, files: DataFrame, txn: Draft) -> None:
        folders = _with_previous_status(_with_status(audit_df), txn)
        status_df = folders.select(
            *SCENE_KEY,
            "status",
            "reason",
            "missing",
            "ambiguous",
            "unreadable",
            "first_seen",
        )
        txn.upsert("scenes", status_df, SCENE_KEY, ["first_seen"])
        delete_tiles(
            txn,
            folders.where("was_ingested AND status != 'ingested'").select(*SCENE_KEY),
        )

        ready_df = with_exprs(
            folders.where("status = 'ingested' AND NOT was_ingested"),
            zoom=str(int(zoom)),
        )
        corrupt_tracker = CorruptFileTracker(files)
        chunks = decode_scene_patches(
            files,
            with_georeference(ready_df),
            [*label_cols, *RASTER_COLUMNS],
            bands,
            CHUNK_SIZE,
            CHUNK_BORDER,
            corrupt_tracker,
        )
        tiles = warp_and_merge(
            chunks, SCENE_KEY, label_cols, get_band_names(bands), layout, "bilinear"
        )
        write_tiles(
            txn, tiles.with_frame(tiles.frame, precedence="scene"), replaces="nothing"
        )
        txn.log("damaged", with_scene_key(corrupt_tracker.report("file_path")))

    def ingest_changed_folders(changed_df: DataFrame, txn: Draft) -> None:
        files = tree.files_below(changed_df)
        audit_df = audit_folders(describe_files(files, bands), bands)
        ingest_scenes(
            audit_df.join(
                with_scene_key(changed_df).drop("file_path"), list(SCENE_KEY)
            ),
            files,
            txn,
        )

    def ingest_delivered_files(audit_df: DataFrame, txn: Draft) -> None:
        # Collects one row per input file that contains a band of a complete scene updated by this batch.
        input_paths = (
            audit_df.where("complete")
            .select(F.explode("deliveries"))
            .distinct()
            .collect()
        )
        files = read_files(spark, source, "scene_files")
        ingest_scenes(
            audit_df,
            files.where(
                F.col("_metadata.file_path").isin([path for (path,) in input_paths])
            ),
            txn,
        )

    if tree := is_folder_tree(spark, source, "scene_files") and Tree.at(spark, source):
        changes_by_folder = with_exprs(tree.changed_folders(spark), day=_TODAY).groupBy(
            "file_path"
        )
        apply_stream(
            changes_by_folder.agg(*aliased_exprs(first_seen="min(day)")),
            catalog,
            ingest_changed_folders,
            every,
            repeat_replays=True,
        )
    else:
        files = stream_table(spark, source, "scene_files", files_per_batch)
        apply_stream(
            _audit_folder_stream(files, bands), catalog, ingest_delivered_files, every
        )
    return compute_tile_totals(
        catalog.tiles(), *SCENE_KEY, "x", "y", "instant", "ready_at"
    )


@reads_images
def stream_multiband_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folder: str | None = None,
    epsg: int = EPSG_WEB_MERCATOR,
    tile_size: int = 256,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each multiband GeoTIFF as it arrives, as a pyramided layer named after the file.

    Reads the files under ``folder``, which defaults to ``multiband``, or to the root of a folder tree that has
    no such folder. If several files map to the same layer name, the first readable one in path order is used,
    regardless of arrival order. The ``files`` table records the ``reason`` for each skipped file, and the
    ``damaged`` log table lists files with corrupt blocks.

    For a folder tree source, each batch reads all changed files by byte range, splitting large ones across
    tasks. An overwritten file replaces its layer as soon as it is readable.
    """
    layout = WorldLayout(epsg, tile_size)
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    prefix = resolve_raster_prefix(spark, source, folder, "multiband")

    def ingest_files(files: DataFrame, txn: Draft) -> None:
        layer_files_df = with_exprs(
            files, layer=file_stem("substring_index(file_path, '/', -1)")
        )
        add_multiband_files(txn, layer_files_df, layout, "bilinear")

    if tree := is_folder_tree(spark, source, "raster_files") and Tree.at(spark, source):
        apply_stream(
            tree.changed_files(spark, prefix),
            catalog,
            ingest_files,
            every,
            repeat_replays=True,
        )
    else:
        stream_df = stream_table(spark, source, "raster_files", files_per_batch)
        apply_stream(
            stream_df.where(F.col("file_path").startswith(prefix)),
            catalog,
            ingest_files,
            every,
            stateful=False,
        )
    return band_totals(catalog.tiles(), *POSITION_KEY)


def stream_latest_ndvi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a catalog of the latest valid NDVI for each cell, breaking timestamp ties by lowest tile ID."""
    catalog = Catalog(spark, resolve_output_folder(spark, output))
    bands = ("ndvi", "source_ms", "source_id")

    def upsert_latest_ndvi(batch_df: DataFrame, txn: Draft) -> None:
        ndvi_tiles = compute_ndvi_tiles(
            _to_tile_set(batch_df.dropDuplicates(["tile_id"]))
        )
        source_cols = aliased_exprs(
            source_ms="transform(ndvi, v -> IF(v IS NULL, NULL, unix_millis(instant)))",
            source_id=f"array_repeat(tile_id, {ndvi_tiles.tile_cells})",
        )
        candidate_dfs = [
            ndvi_tiles.frame.select(*POSITION_KEY, "tile_id", "ndvi", *source_cols)
        ]
        if catalog.exists():
            existing_df = prune_to_keys(catalog.tiles(), batch_df).frame.drop("z_index")
            candidate_dfs.append(
                filter_by_keys(existing_df, batch_df, POSITION_KEY, POSITION_KEY)
            )
        skewed_keys = SkewedKeys.of(batch_df, POSITION_KEY, ndvi_tiles.stack_limit)
        candidate_tiles = ndvi_tiles.with_frame(
            skewed_keys.split(union_all(candidate_dfs), ["tile_id"]), bands=bands
        )
        write_tiles(
            txn,
            composite_by_max_band(
                candidate_tiles,
                POSITION_KEY,
                "source_ms",
                "source_id",
                skewed_keys.widest,
            ),
            replaces="keys",
        )

    apply_stream(
        _read_tile_stream(spark, source, files_per_batch),
        catalog,
        upsert_latest_ndvi,
        every,
        stateful=False,
    )
    return catalog.tiles().frame.select(
        *POSITION_KEY,
        "ndvi",
        "source_ms",
        *aliased_exprs(cells=count_valid_cells("ndvi")),
    )


def stream_field_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fields: str | None = None,
    drop: float = 0.15,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``alerts`` table of satellite passes where a field's mean NDVI fell by more than ``drop``.

    Incoming tiles are stored by layer and month so they can be merged with later versions. A late tile can
    change any part of a time series, so compact per-tile readings are stored by layer, region and year. Each
    batch recomputes the affected years and reads only the first and last entry of each series for other years.
    """
    fields_df = checkpoint(_with_region(read_fields(spark, fields or source)))

    def update_alerts(batch_df: DataFrame, txn: Draft) -> None:
        is_first_batch = not txn.partitions("versions")
        tiles_df = with_exprs(
            batch_df, month=f"trunc({utc_day('instant')}, 'month')"
        ).hint("rebalance", "layer", "month")
        versions_df = txn.append(
            "versions", tiles_df, ["layer", "month"], TABLE_LAYOUT.tile_size**2
        )
        if not is_first_batch:
            affected_months_df = txn.read(
                "versions", txn.partitions_for("versions", versions_df)
            )
            versions_df = filter_by_keys(
                affected_months_df, versions_df, _TILE_KEY, ["tile_id"]
            )
        keys = ["region", "field_id", *_TILE_KEY]
        readings_df = compute_ndvi_statistics(
            fields_df, _to_tile_set(versions_df.drop("month")), keys
        )
        readings_df = readings_df.select(
            *keys,
            "cells",
            "mean_ndvi",
            *aliased_exprs(year=f"year({utc_day('instant')})"),
        )
        txn.upsert("readings", readings_df, keys, _YEAR_PARTITION_COLUMNS)
        _recompute_alerts(txn, set(txn.writes("readings")[-1].partitions), drop)

    store = Store(spark, resolve_output_folder(spark, output))
    apply_stream(
        _read_tile_stream(spark, source, files_per_batch),
        store,
        update_alerts,
        every,
        stateful=False,
    )
    return store.read("alerts").select(
        *SERIES_KEY,
        "instant",
        "cells",
        "mean_ndvi",
        "previous_instant",
        "previous_mean",
    )


def _recompute_alerts(txn: Draft, touched: set[Partition], drop: float) -> None:
    """Recompute the alerts in the ``touched`` year partitions, and the cross-year alerts in their regions.

    The ``ends`` table stores the first and last entry of each series per year, since only those entries can
    be adjacent to an entry in another year.
    """
    regions = {partition[:2] for partition in touched}
    series_cols = ["region", "year", *SERIES_KEY]
    entries = (
        txn.read("readings", touched)
        .where("cells > 0")
        .groupBy(*series_cols, "instant")
    )
    entries = checkpoint(
        entries.agg(
            *aliased_exprs(
                cells="sum(cells)", mean_ndvi="sum(cells * mean_ndvi) / sum(cells)"
            )
        )
    )
    entry_expr = "struct(instant, cells, mean_ndvi)"
    endpoints_df = entries.groupBy(*series_cols).agg(
        *aliased_exprs(
            ends=f"array_distinct(array(min({entry_expr}), max({entry_expr})))"
        )
    )
    txn.drop("ends", touched)
    other_years = {
        partition for partition in txn.partitions("ends") if partition[:2] in regions
    }
    txn.append(
        "ends",
        endpoints_df.selectExpr(*series_cols, "inline(ends)").hint(
            "rebalance", *_YEAR_PARTITION_COLUMNS
        ),
        _YEAR_PARTITION_COLUMNS,
    )

    drops_df = find_ndvi_drops(
        union_all([with_exprs(entries, touched="true"), txn.read("ends", other_years)]),
        drop,
    )
    is_same_year = f"year = year({utc_day('previous_instant')})"
    drops_df = drops_df.where(f"touched OR NOT {is_same_year}").drop("touched")
    alerts_df = with_exprs(
        drops_df, year=f"IF({is_same_year}, year, {_CROSS_YEAR_PARTITION})"
    )
    txn.drop(
        "alerts", touched | {(*region, _CROSS_YEAR_PARTITION) for region in regions}
    )
    txn.append(
        "alerts",
        alerts_df.hint("rebalance", *_YEAR_PARTITION_COLUMNS),
        _YEAR_PARTITION_COLUMNS,
    )


def _audit_folder_stream(files: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Audit each folder as its files arrive. Streaming state holds their headers and input paths (``deliveries``)."""
    headers_df = describe_files(
        with_exprs(files, delivery="_metadata.file_path"), bands, ["delivery"]
    )
    deduplicated_df = with_exprs(headers_df.dropDuplicates(["file_path"]), day=_TODAY)
    deliveries_expr = "collect_set(IF(entry != 'MTL', delivery, NULL))"
    return audit_folders(
        deduplicated_df, bands, first_seen="min(day)", deliveries=deliveries_expr
    )


def _with_status(audit_df: DataFrame) -> DataFrame:
    return with_exprs(
        audit_df,
        reason="coalesce(band_fault, time_fault)",
        status="""CASE
            WHEN bands_ok AND time_status = 'ok' THEN 'ingested'
            WHEN size(ambiguous) + size(unreadable) > 0 OR NOT same_size THEN 'refused'
            WHEN time_status IN ('no_date', 'bad_date') THEN 'refused'
            ELSE 'waiting' END""",
        ready_at="array_max(array_append(bands, metadata).file.modified_at)",
    ).drop("metadata", "quality")


def _with_previous_status(folders: DataFrame, txn: Draft) -> DataFrame:
    """Add a ``was_ingested`` column that flags folders ingested before this batch."""
    folders = checkpoint(folders)
    if not txn.partitions("scenes"):
        return with_exprs(folders, was_ingested="false")
    previous_df = txn.read("scenes", txn.partitions_for("scenes", folders))
    previous_df = previous_df.selectExpr(
        *SCENE_KEY, "status = 'ingested' AS was_ingested"
    )
    return checkpoint(
        folders.join(previous_df, list(SCENE_KEY), "left").fillna(
            {"was_ingested": False}
        )
    )


def _with_region(rings_df: DataFrame) -> DataFrame:
    """Add a ``region`` column with the same value for all polygon rings of a field."""
    layout, zoom = TABLE_LAYOUT, str(_REGION_ZOOM)
    start_z_index = z_index(
        layout.tile_of(layout.gx("ring[0].lng", zoom)),
        layout.tile_of(layout.gy("ring[0].lat", zoom)),
    )
    return rings_df.join(
        rings_df.groupBy("field_id").agg(
            *aliased_exprs(region=f"min({start_z_index})")
        ),
        "field_id",
    )


def _read_tile_stream(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, source, "timed_tiles", files_per_batch).select(
        "tile_id", *_TILE_KEY, "red", "nir"
    )


def _to_tile_set(frame: DataFrame) -> TileSet:
    return TileSet(frame, TABLE_LAYOUT, ("red", "nir"), precedence="tile_id")

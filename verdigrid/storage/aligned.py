"""Merged tiles stored in tables bucketed by position, so that later jobs can reuse their partitioning.

Tiles with the same zoom, column and row go to the same bucket regardless of layer or instant, including across
stores with the same bucket count. Layers can then be joined by position without shuffling cell data.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import SparkSession

from verdigrid.functions.sql import union_all
from verdigrid.layout import WorldLayout
from verdigrid.operators.merge import merge_tiles, merge_in_single_shuffle
from verdigrid.operators.skew import SkewedKeys, lookup_join, filter_by_keys
from verdigrid.session import defaults
from verdigrid.storage.files import Location
from verdigrid.storage.outputs import parquet_writer
from verdigrid.storage.store import Store
from verdigrid.tiles import TileSet

BUCKET_COLUMNS = ["zoom", "x", "y"]

_BUCKETED, _CROWDED = "bucketed", "crowded"


class AlignedTiles(Store):
    """A store of bucketed tiles. Skewed positions that would overload a bucket go to a separate, unbucketed table."""

    def exists(self) -> bool:
        return _BUCKETED in self.properties

    def save(
        self, tiles: TileSet, num_buckets: int | None = None, step: str | None = None
    ) -> None:
        """Merge ``tiles`` and overwrite the store with the result. Defaults to one bucket per shuffle partition.

        A single shuffle both merges and buckets the tiles, so each bucket is written as one sorted file.
        """
        skewed_keys = SkewedKeys.of(tiles.frame, BUCKET_COLUMNS, tiles.stack_limit)
        folder = f"{_BUCKETED}/{uuid.uuid4().hex}"
        with self.commit(step) as draft, defaults(self.spark), _temp_table_name(
            self.spark
        ) as table_name:
            num_buckets = num_buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            merged_df = merge_in_single_shuffle(
                tiles.with_frame(skewed_keys.others(tiles.frame)),
                BUCKET_COLUMNS,
                num_buckets,
            ).frame
            writer = (
                parquet_writer(merged_df, tiles.tile_cells)
                .bucketBy(num_buckets, *BUCKET_COLUMNS)
                .sortBy(*BUCKET_COLUMNS)
            )
            writer.saveAsTable(table_name, path=self._path(folder))
            draft.drop(_CROWDED, {()})
            if skewed_keys:
                skewed_tiles = merge_tiles(
                    tiles.with_frame(skewed_keys.members(tiles.frame))
                )
                draft.append(_CROWDED, skewed_tiles.frame, row_cells=tiles.tile_cells)
            metadata = {
                "schema": merged_df.schema.toDDL(),
                "layout": asdict(tiles.layout),
                "bands": tiles.bands,
            }
            draft.properties[_BUCKETED] = metadata | {
                "folder": folder,
                "buckets": num_buckets,
            }

    def join(self, other: "AlignedTiles", prefix: str, *bands: str) -> TileSet:
        """Inner join with ``other`` on tile position, adding ``prefix`` to its non-key columns.

        The bucketed tables are joined without a shuffle. Only the few tiles at skewed positions move, via a lookup join.
        """
        (left, *left_skewed), right_dfs = self._tables(bands), [
            tiles.frame for tiles in other._tables(bands)
        ]
        renames = {
            name: f"{prefix}{name}"
            for name in right_dfs[0].columns
            if name not in BUCKET_COLUMNS
        }
        right_dfs, right_keys = [df.withColumnsRenamed(renames) for df in right_dfs], [
            f"{prefix}layer"
        ]
        joined_dfs = [left.frame.join(right_dfs[0].hint("merge"), BUCKET_COLUMNS)]
        for skewed in left_skewed:
            matching_df = filter_by_keys(
                union_all(right_dfs), skewed.frame, BUCKET_COLUMNS, right_keys
            )
            joined_dfs.append(
                lookup_join(skewed.frame, matching_df, BUCKET_COLUMNS, left.keys)
            )
        for skewed in right_dfs[1:]:
            joined_dfs.append(
                lookup_join(
                    skewed,
                    filter_by_keys(left.frame, skewed, BUCKET_COLUMNS, left.keys),
                    BUCKET_COLUMNS,
                    right_keys,
                )
            )
        return left.with_frame(
            union_all(joined_dfs),
            bands=(*bands, *(f"{prefix}{band}" for band in bands)),
        )

    def _tables(self, bands: tuple[str, ...]) -> list[TileSet]:
        """Return the bucketed tiles, followed by the skewed tiles if there are any."""
        metadata = self.properties[_BUCKETED]
        bucket_columns = ", ".join(BUCKET_COLUMNS)
        path = self._path(metadata["folder"]).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({metadata["schema"]}) USING parquet
                    CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {metadata["buckets"]} BUCKETS LOCATION '{path}'"""
            )
            dfs = [
                self.spark.table(table_name),
                *([self.read(_CROWDED)] if self.partitions(_CROWDED) else []),
            ]
        layout = WorldLayout(**metadata["layout"])
        return [
            TileSet(df, layout, tuple(metadata["bands"])).select_bands(*bands)
            for df in dfs
        ]

    def _path(self, folder: str) -> str:
        return Location(self.spark, f"{self.root}/{folder}").qualified()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, as bucketing requires Spark's catalog. The table is dropped on exit; its files remain."""
    table_name = f"verdigrid_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

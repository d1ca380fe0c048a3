"""Incremental updates and pyramid maintenance for stored catalogs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import period_start, utc_day
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.cover import KeyIndex
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.pyramid import filter_to_levels, get_base_zooms, build_pyramid
from verdigrid.operators.skew import lookup_join, filter_by_keys
from verdigrid.storage.catalog import (
    TILES_TABLE,
    Catalog,
    build_layer_attributes,
    drop_layers,
    write_attributes,
    write_tiles,
)
from verdigrid.storage.scratch import materialize_with_stats
from verdigrid.storage.store import Draft
from verdigrid.tiles import LEVEL_KEY, TileSet


def deduplicate_with_copy_count(tiles: TileSet) -> TileSet:
    """Deduplicate unmerged tiles and add ``copies``, the number of distinct tiles with the same key."""
    if tiles.precedence is None:
        return tiles.with_frame(with_exprs(tiles.frame, copies="1L"))
    copy_counts = tiles.frame.groupBy(*tiles.keys).agg(
        *aliased_exprs(copies=f"count(DISTINCT {tiles.precedence})")
    )
    deduplicated = tiles.frame.dropDuplicates([*tiles.keys, tiles.precedence])
    with_counts = lookup_join(
        deduplicated,
        copy_counts.where("copies > 1"),
        tiles.keys,
        [tiles.precedence],
        "left",
    )
    return tiles.with_frame(with_counts.fillna({"copies": 1}))


def apply_deliveries(catalog: Catalog, tiles: TileSet, period: str) -> None:
    """Upsert tiles into the catalog, one commit per calendar ``period`` of ``written_at``, oldest first.

    Each commit records a watermark, and only newer tiles are applied, so reruns are idempotent and an
    interrupted run resumes at the first unfinished delivery. Keys with late-arriving tiles (at or before
    the watermark) are merged again, so ``tiles`` must retain all previously applied versions.
    """
    if missing_columns := sorted({"tile_id", "written_at"} - set(tiles.frame.columns)):
        raise ValueError(
            f"Deliveries are ranked by {missing_columns}, which these tiles lack; give a table of tile versions"
        )
    applied = catalog.properties.get("deliveries", {})
    watermark = max((last_ts for last_ts, _ in applied.values()), default=-(2**63) + 1)
    with_period = with_exprs(
        tiles.frame,
        name=f"string({utc_day(period_start(period, 'written_at'))})",
        at="unix_micros(written_at)",
    )
    deliveries = with_period.select("name", "at", "tile_id").distinct().groupBy("name")
    deliveries = deliveries.agg(
        *aliased_exprs(
            first="min(at)",
            last="max(at)",
            tiles="count(*)",
            behind=f"count_if(at <= {watermark}L)",
        )
    )
    deliveries = sorted(deliveries.collect())
    max_rows_per_key = KeyIndex.of(tiles).depth + 1

    late_deliveries = {
        name: (min(last_ts, watermark), old_count)
        for name, _, last_ts, _, old_count in deliveries
        if old_count > applied.get(name, (0, 0))[1]
    }
    if late_deliveries:
        applied = applied | late_deliveries
        with catalog.commit(f"late tiles from {min(late_deliveries)}") as draft:
            draft.properties["deliveries"] = applied
            old_tiles = tiles.where(f"written_at <= timestamp_micros({watermark})")
            write_tiles(
                draft,
                _merge_latest_values(
                    _find_partially_merged_tiles(catalog, old_tiles),
                    None,
                    max_rows_per_key,
                ),
                replaces="keys",
            )
    for name, first_ts, last_ts, tile_count, old_count in deliveries:
        if last_ts > watermark:
            pending_filter = f"written_at BETWEEN timestamp_micros({max(first_ts, watermark + 1)}) AND timestamp_micros({last_ts})"
            applied = applied | {
                name: (last_ts, applied.get(name, (0, 0))[1] + tile_count - old_count)
            }
            with catalog.commit(f"delivery from {name}") as draft:
                draft.properties["deliveries"] = applied
                write_tiles(
                    draft,
                    _merge_latest_values(
                        tiles.where(pending_filter), catalog, max_rows_per_key
                    ),
                    replaces="keys",
                )
    if not catalog.exists():
        catalog.save(_merge_latest_values(tiles, None, max_rows_per_key))


def _find_partially_merged_tiles(catalog: Catalog, tiles: TileSet) -> TileSet:
    """Return all versions of the keys that have more versions in ``tiles`` than the catalog has merged."""
    input_counts = tiles.frame.groupBy(*tiles.keys).agg(
        *aliased_exprs(given="count(DISTINCT tile_id)")
    )
    version_counts = input_counts.join(
        catalog.tiles().frame.select(*tiles.keys, "versions"), tiles.keys, "left"
    )
    stale_keys = version_counts.where("given > coalesce(versions, 0)")
    return tiles.with_frame(
        filter_by_keys(tiles.frame, stale_keys, tiles.keys, ["tile_id"])
    )


def _merge_latest_values(
    delivery: TileSet, catalog: Catalog | None, max_rows_per_key: int
) -> TileSet:
    """Merge a delivery, keeping the latest non-null value per cell and band, by ``written_at`` and then ``tile_id``.

    Tiles stored in ``catalog`` under the same keys are included. Each result has a ``versions`` count and an
    ``updated_at`` timestamp.
    """
    keys, bands = delivery.keys, delivery.bands
    versions = delivery.frame.select(
        *keys, *bands, "tile_id", *aliased_exprs(updated_at="written_at", versions="0L")
    )
    if catalog and catalog.exists():
        stored = filter_by_keys(
            catalog.tiles().frame.drop("z_index"), versions, keys, keys
        )
        versions = union_all([versions, stored])
    ranked = with_exprs(versions, age="struct(-unix_micros(updated_at), ~tile_id)")
    return merge_tiles(
        delivery.with_frame(ranked, precedence="age"),
        max_rows_per_key,
        versions="sum(versions) + count(DISTINCT tile_id)",
        updated_at="max(updated_at)",
    )


def write_layers(
    draft: Draft, base: TileSet, max_zoom: int | None, num_layers: int = 1
) -> TileSet:
    """Add complete layers and their attributes to a commit, and return all written tiles.

    ``max_zoom`` is the highest base zoom; without it no pyramid is built. When ``num_layers`` is
    large, small levels share files.
    """
    draft.expect_partitions(_levels(num_layers, max_zoom))
    written = write_tiles(draft, base)
    if max_zoom:
        overviews = write_tiles(
            draft, build_pyramid(written, max_zoom), replaces="nothing"
        )
        written = written.with_frame(written.frame.unionByName(overviews.frame))
    write_attributes(draft, build_layer_attributes(written))
    return written


def write_pyramid_in_steps(
    catalog: Catalog, tiles: TileSet, version: str = ""
) -> TileSet:
    """Write each layer's merged base zoom and all coarser levels, and return the coarser levels as written.

    The base and each tier of levels are committed separately, so a rerun on the same tiles resumes
    after the last completed commit. The input is identified by a digest of its label columns; if values
    can change while the labels stay the same, ``version`` must change too.
    """
    # Compute the digest, the base zooms and the maximum tiles per key in a single pass over the labels.
    digest_expr = f"sum(cast(xxhash64({', '.join(tiles.labels)}) AS DECIMAL(28)))"
    key_stats = tiles.frame.groupBy(*tiles.keys).agg(
        *aliased_exprs(digest=digest_expr, depth="count(*)")
    )
    layer_stats = key_stats.groupBy("layer").agg(
        *aliased_exprs(zoom="max(zoom)", digest="sum(digest)", depth="max(depth)")
    )
    stats = materialize_with_stats(
        layer_stats, top="max(zoom)", digest="string(sum(digest))", depth="max(depth)"
    )
    base_zooms = replace(stats, frame=stats.frame.select(*LEVEL_KEY))
    run_name = f"pyramid of {stats.facts['digest']} {version}"
    completed_steps = catalog.latest_run(run_name)

    def commit_tier(tier: TileSet, zooms: range | None = None) -> TileSet:
        step = (
            f"{run_name}: {f'zooms {zooms.start} to {zooms[-1]}' if zooms else 'base'}"
        )
        if step in completed_steps:
            return tier.with_frame(
                catalog.added(TILES_TABLE, [completed_steps[step]]).drop("z_prefix")
            )
        with catalog.commit(step) as draft:
            return (
                write_tiles(draft, tier, replaces="nothing")
                if zooms
                else write_tiles(draft, tier)
            )

    base = merge_tiles(
        filter_to_levels(tiles, base_zooms), stats.facts["depth"] or 0
    ).windowed()
    return build_pyramid(commit_tier(base), stats.facts["top"] or 0, commit_tier)


def write_pyramid(catalog: Catalog, tiles: TileSet) -> None:
    """Overwrite layers and their attributes in one commit, building each pyramid from the layer's highest zoom."""
    base_zooms = get_base_zooms(tiles)
    with catalog.commit() as draft:
        write_layers(
            draft,
            merge_tiles(filter_to_levels(tiles, base_zooms)).windowed(),
            base_zooms.facts["top"],
            base_zooms.rows,
        )


def refresh_pyramid(
    catalog: Catalog, tiles: TileSet, new_rows: DataFrame, step: str | None = None
) -> None:
    """Incrementally update the catalog's pyramids to match ``tiles``, given the ``new_rows`` among them.

    Only keys in ``new_rows`` are merged again, and only their ancestors are recomputed. A layer that
    gained a higher zoom is rebuilt from scratch, since ``new_rows`` contains its entire new base level.
    """
    keys = tiles.keys
    base_zooms = get_base_zooms(tiles)
    stored_zooms = (
        catalog.attributes().groupBy("layer").agg(*aliased_exprs(known="max(zoom)"))
    )
    # Safe to collect: the catalog's commit record already lists these layers.
    layers_to_rebuild = [
        row.layer
        for row in base_zooms.frame.join(stored_zooms, "layer")
        .where("zoom > known")
        .collect()
    ]
    stored = catalog.tiles().where(~F.col("layer").isin(layers_to_rebuild))

    changed = filter_to_levels(tiles.with_frame(new_rows), base_zooms).frame
    base = merge_tiles(
        tiles.with_frame(filter_by_keys(tiles.frame, changed, keys, [tiles.precedence]))
    ).windowed()
    with catalog.commit(step) as draft:
        draft.expect_partitions(_levels(base_zooms.rows, base_zooms.facts["top"]))
        drop_layers(draft, layers_to_rebuild)
        base = write_tiles(draft, base, replaces="keys")
        overviews = write_tiles(
            draft,
            build_pyramid(base, base_zooms.facts["top"], stored=stored),
            replaces="keys",
        )
        all_tiles = union_all(tile_set.frame for tile_set in (stored, base, overviews))
        write_attributes(draft, build_layer_attributes(stored.with_frame(all_tiles)))


def _levels(num_layers: int, max_zoom: int | None) -> int:
    return num_layers * ((max_zoom or 0) + 1)

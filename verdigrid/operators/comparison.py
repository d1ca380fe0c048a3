"""Cell-by-cell comparison of stored layers."""

from pyspark.sql import DataFrame

from verdigrid.functions.cells import map_bands, ndvi
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.storage.aligned import AlignedTiles
from verdigrid.tiles import TileSet


def compute_ndvi_differences(
    compared_tiles: AlignedTiles, base_tiles: AlignedTiles
) -> TileSet:
    """Compute the ``difference`` band: NDVI of a ``compared_layer`` minus that of an overlapping spatial ``base_layer``.

    Each pair becomes a layer whose name is the JSON array of the two layer names. If both inputs are the same
    store, a layer is compared only with those whose names sort before its own.
    """
    pairs = compared_tiles.join(base_tiles, "base_", "red", "nir")
    if compared_tiles.root == base_tiles.root:
        pairs = pairs.where("base_layer < layer")
    renamed_df = with_exprs(
        pairs.frame, compared_layer="layer", layer="to_json(array(layer, base_layer))"
    )
    ndvi_exprs = (
        map_bands(ndvi, f"{prefix}red", f"{prefix}nir") for prefix in ("", "base_")
    )
    return pairs.with_frame(renamed_df).derive(
        difference=map_bands(lambda compared, base: f"{compared} - {base}", *ndvi_exprs)
    )


def summarise_differences(differences: TileSet) -> DataFrame:
    """Aggregate the output of :func:`compute_ndvi_differences` into counts, mean and root mean square.

    Returns one row per layer pair, zoom and ``time_ms`` (0 for spatial layers).
    """
    time_ms_expr = "unix_millis(instant)" if differences.timed else "0L"
    group_cols = aliased_exprs(
        base_layer="base_layer",
        kind=f"'{differences.kind}'",
        layer="compared_layer",
        zoom="zoom",
    )
    return (
        differences.cells()
        .groupBy(*group_cols, *aliased_exprs(time_ms=time_ms_expr))
        .agg(
            *aliased_exprs(
                tiles="count_if(pos = 0)",
                cells="count(difference)",
                mean_difference="avg(difference)",
                rms_difference="sqrt(avg(difference * difference))",
            )
        )
    )

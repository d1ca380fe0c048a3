"""Point-in-box spatial join, implemented as an equi-join regardless of box size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.sql import with_exprs
from verdigrid.operators.skew import salted_pair_join
from verdigrid.storage.scratch import materialize_with_stats

BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
_BLOCK_KEY = ("shift", "block_x", "block_y")


def join_boxes(
    points_df: DataFrame, boxes_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join points (``x``, ``y``) to containing boxes (``min_x`` to ``max_y``, inclusive) with the same ``on`` keys.

    Coordinates are integers. Boxes are indexed on a hierarchy of grids whose block size grows by factors
    of four, each at the level where it spans at most five blocks per side. Points are looked up at every
    level in use. The number of index rows per box is therefore bounded regardless of its size. If the index
    is too large to broadcast, skewed blocks are salted on both sides to bound the pairs produced per join key.
    """
    boxes_df = with_exprs(
        boxes_df,
        shift="int((length(bin(greatest(max_x - min_x, max_y - min_y))) - 1) div 2 * 2)",
    )
    for axis in "xy":
        blocks_expr = f"explode(sequence(shiftright(min_{axis}, shift), shiftright(max_{axis}, shift)))"
        boxes_df = with_exprs(boxes_df, **{f"block_{axis}": blocks_expr})
    index = materialize_with_stats(boxes_df, shifts="collect_set(shift)")
    points_df = with_exprs(
        points_df,
        shift=f"explode(array({', '.join(map(str, sorted(index.facts['shifts'] or [0])))}))",
    )
    points_df = with_exprs(
        points_df, block_x="shiftright(x, shift)", block_y="shiftright(y, shift)"
    )
    join_keys = [*on, *_BLOCK_KEY]
    candidates_df = (
        points_df.join(index.for_join(), join_keys)
        if index.small
        else salted_pair_join(points_df, index.frame, join_keys)
    )
    return candidates_df.where(
        "x >= min_x AND x <= max_x AND y >= min_y AND y <= max_y"
    ).drop(*_BLOCK_KEY, *BOX_COLUMNS)

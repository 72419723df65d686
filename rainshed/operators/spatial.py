"""Spatially join intersecting bounding boxes without a cross join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.geometry import Box
from rainshed.functions.numbers import clamp

# Width of a coarse tile, in fine tiles. A box wider or taller than a coarse tile counts as large.
COARSE_FACTOR = 32
# Each pair of boxes is joined in exactly one size class (the "lane" column). Only BOTH_SMALL uses fine tiles.
BOTH_SMALL, LEFT_LARGE, ONLY_RIGHT_LARGE = 0, 1, 2
_TILE_KEY = ["lane", "tile_x", "tile_y"]

# A function that inner joins two DataFrames on a join key.
Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def join_boxes(
    left: DataFrame,
    left_box_col: str,
    right: DataFrame,
    right_box_col: str,
    tile_degrees: float,
    join_fn: Join | None = None,
) -> DataFrame:
    """Return each pair of rows whose bounding boxes overlap or touch, exactly once.

    Boxes are replicated to every grid tile they touch, each ``tile_degrees`` wide, and joined on the tile,
    which distributes a very large box over many join keys. Pairs with a large box use coarse tiles, so even
    a global box is not replicated much more than a thousand times. A pair is kept only in the tile that
    contains the south-west corner of its intersection, which avoids a second shuffle to deduplicate.
    For joins with high fan-out, pass a salted ``join_fn`` to split the skewed tiles.
    """
    coarse_tile_degrees = tile_degrees * COARSE_FACTOR
    tile_size = F.when(F.col("lane") == BOTH_SMALL, tile_degrees).otherwise(
        coarse_tile_degrees
    )

    def to_tile_index(degrees: Column) -> Column:
        return F.floor(clamp(degrees, -180.0, 180.0) / tile_size)

    def explode_tiles(
        df: DataFrame, box: Box, lanes_if_small: list[int], lanes_if_large: list[int]
    ) -> DataFrame:
        is_large = (
            F.greatest(box.xmax - box.xmin, box.ymax - box.ymin) > coarse_tile_degrees
        )
        return (
            df.withColumn(
                "lane",
                F.explode(
                    F.when(is_large, F.lit(lanes_if_large)).otherwise(
                        F.lit(lanes_if_small)
                    )
                ),
            )
            .withColumn(
                "tile_x",
                F.explode(F.sequence(to_tile_index(box.xmin), to_tile_index(box.xmax))),
            )
            .withColumn(
                "tile_y",
                F.explode(F.sequence(to_tile_index(box.ymin), to_tile_index(box.ymax))),
            )
        )

    left_box = Box.of(left_box_col)
    right_box = Box.of(right_box_col)
    left_tiles = explode_tiles(
        left, left_box, [BOTH_SMALL, ONLY_RIGHT_LARGE], [LEFT_LARGE]
    )
    right_tiles = explode_tiles(
        right, right_box, [BOTH_SMALL, LEFT_LARGE], [LEFT_LARGE, ONLY_RIGHT_LARGE]
    )
    candidates = (
        join_fn(left_tiles, right_tiles, _TILE_KEY)
        if join_fn
        else left_tiles.join(right_tiles, _TILE_KEY)
    )
    ref_tile_x = to_tile_index(F.greatest(left_box.xmin, right_box.xmin))
    ref_tile_y = to_tile_index(F.greatest(left_box.ymin, right_box.ymin))
    return candidates.where(
        left_box.meets(right_box)
        & (F.col("tile_x") == ref_tile_x)
        & (F.col("tile_y") == ref_tile_y)
    ).drop(*_TILE_KEY)

"""Find water bodies in masks of any size using connected-component labelling.

Images are split into tiles of bounded size. Tasks label the components within each tile, and only
those that touch across a tile border are passed to the distributed connected-components step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.operators.components import (
    min_reachable_nodes,
    with_components,
    with_node_ids,
)
from rainshed.operators.patches import IMAGE_KEY
from rainshed.operators.skew import rebalance_by_key
from rainshed.operators.water import BLOCK_KEY, BLOCK_SIDE
from rainshed.session import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_BLOCKS = 32
TILES_PER_BATCH = 64
_TILE_COMPONENT_SCHEMA = """aoi_id bigint, scene_id bigint, first_y bigint, first_x bigint, n_pixels bigint,
    max_y bigint, min_x bigint, max_x bigint, seams array<struct<y2: bigint, x2: bigint>>"""


def _water_pixels(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack per-tile lists of blocks into the tile index, y and x of every water pixel."""
    block_y, block_x, water = (field.to_numpy() for field in blocks.flatten().flatten())
    bits = np.unpackbits(water.astype("<i8").view(np.uint8), bitorder="little")
    block, row, column = np.nonzero(bits.reshape(-1, BLOCK_SIDE, BLOCK_SIDE))
    tile = np.repeat(np.arange(len(blocks)), pc.list_value_length(blocks).to_numpy())[
        block
    ]
    return tile, block_y[block] * BLOCK_SIDE + row, block_x[block] * BLOCK_SIDE + column


def _tile_border_keys(
    labels: np.ndarray, y: np.ndarray, x: np.ndarray, side: int
) -> pa.Array:
    """Return each component's pixel edges on a tile border, keyed by their doubled midpoint coordinates."""
    row, column = y % side, x % side
    borders = [
        (row == 0, -1, 0),
        (row == side - 1, 1, 0),
        (column == 0, 0, -1),
        (column == side - 1, 0, 1),
    ]
    border_labels, y2, x2 = np.hstack(
        [(labels[mask], 2 * y[mask] + dy, 2 * x[mask] + dx) for mask, dy, dx in borders]
    )
    order = np.argsort(border_labels)
    offsets = np.searchsorted(border_labels[order], np.arange(labels.max() + 2)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([y2[order], x2[order]], ["y2", "x2"])
    )


def _label_tile_components(tiles: pa.RecordBatch, side: int) -> pa.RecordBatch:
    tile, y, x = _water_pixels(tiles["blocks"])
    # Pad by one row and column so that neighbour lookups do not wrap into the next row or tile.
    stride = side + 1
    flat_index = (tile * stride + y % side) * stride + x % side
    order = np.argsort(flat_index)
    flat_index, tile, y, x = flat_index[order], tile[order], y[order], x[order]

    neighbours = np.concatenate([flat_index + 1, flat_index + stride])
    positions = np.minimum(np.searchsorted(flat_index, neighbours), len(flat_index) - 1)
    matches = np.flatnonzero(flat_index[positions] == neighbours)
    roots = min_reachable_nodes(
        len(flat_index), matches % len(flat_index), positions[matches]
    )
    first_pixels, labels = np.unique(roots, return_inverse=True)

    def reduce_by_component(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = values[first_pixels]
        ufunc.at(result, labels, values)
        return result

    return pa.record_batch(
        {
            **{column: tiles[column].take(tile[first_pixels]) for column in IMAGE_KEY},
            "first_y": y[first_pixels],
            "first_x": x[first_pixels],
            "n_pixels": np.bincount(labels),
            "max_y": reduce_by_component(np.maximum, y),
            "min_x": reduce_by_component(np.minimum, x),
            "max_x": reduce_by_component(np.maximum, x),
            "seams": _tile_border_keys(labels, y, x, side),
        }
    )


def _iter_tile_components(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TILES_PER_BATCH):
            yield _label_tile_components(batch.slice(start, TILES_PER_BATCH), side)


def find_water_bodies(blocks: DataFrame, tile_blocks: int = TILE_BLOCKS) -> DataFrame:
    """Return one row per 4-connected water body, with its first pixel, pixel count and bounds."""
    tiles = (
        blocks.where("water != 0")
        .groupBy(
            *IMAGE_KEY, *(F.floor(F.col(axis) / tile_blocks) for axis in BLOCK_KEY)
        )
        .agg(F.collect_list(F.struct(*BLOCK_KEY, "water")).alias("blocks"))
        .select(*IMAGE_KEY, "blocks")
    )
    tile_components = with_node_ids(
        tiles.mapInArrow(
            partial(_iter_tile_components, side=tile_blocks * BLOCK_SIDE),
            _TILE_COMPONENT_SCHEMA,
        )
    )
    edges = (
        tile_components.selectExpr(*IMAGE_KEY, "node AS piece", "inline(seams)")
        .groupBy(*IMAGE_KEY, "y2", "x2")
        .agg(F.min("piece").alias("node"), F.max("piece").alias("neighbour"))
        .where("node != neighbour")
    )
    return (
        with_components(
            tile_components.drop("seams"), rebalance_by_key(edges, *IMAGE_KEY)
        )
        .groupBy(*IMAGE_KEY, "component")
        .agg(
            F.min("first_y").cast("int").alias("first_y"),
            F.min_by("first_x", F.struct("first_y", "first_x"))
            .cast("int")
            .alias("first_x"),
            F.sum("n_pixels").alias("n_pixels"),
            F.max("max_y").cast("int").alias("max_y"),
            F.min("min_x").cast("int").alias("min_x"),
            F.max("max_x").cast("int").alias("max_x"),
        )
        .drop("component")
    )

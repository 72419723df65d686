"""Reduce shuffle volume by grouping neighbouring zones into blocks.

Many zones can overlap one cell, such as fields along its borders and their enclosing basins. A *block* is a
size-bounded set of such zones. Each cell row is shuffled once per block, with the ids and weights of the block's
zones that overlap the cell, and is exploded to one row per zone only in the task that averages them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.operators.zones import Zones
from rainshed.session import materialize

BLOCK_ID = "block_id"


def _assign_cells_to_blocks(cells: DataFrame, cells_per_block: int) -> DataFrame:
    """Group zones by ``hub``, the largest zone they share a cell with, and split each group into blocks."""
    largest_zone = F.max(F.struct("n_cells", "aoi_id")).over(
        Window.partitionBy("cell_id", "salt")
    )
    zone_window = Window.partitionBy("aoi_id")
    # A zone's cells tie in this ordering, so they get the same running count and end up in the same block.
    running_cell_count = F.count("*").over(
        Window.partitionBy("hub").orderBy("first_cell", "aoi_id")
    )
    return (
        cells.withColumn("hub", largest_zone)
        .withColumns(
            {
                "hub": F.max("hub").over(zone_window),
                "first_cell": F.min("cell_id").over(zone_window),
            }
        )
        .withColumn(
            BLOCK_ID, F.xxhash64("hub", F.ceil(running_cell_count / cells_per_block))
        )
        .groupBy("cell_id", "salt", BLOCK_ID)
        .agg(F.collect_list(F.struct("aoi_id", "weight")).alias("zones"))
        .selectExpr(
            "cell_id",
            "salt",
            BLOCK_ID,
            "zones.aoi_id AS aoi_ids",
            "zones.weight AS weights",
        )
    )


def join_cells_to_blocks(
    cell_rows: DataFrame, zones: Zones, cells_per_block: int
) -> DataFrame:
    """Join each cell row to every block that overlaps the cell, adding the block id, ``aoi_ids`` and ``weights``.

    Excluding its first zone, a block's zones have fewer than ``cells_per_block`` cells in total.
    """
    blocks = materialize(_assign_cells_to_blocks(zones.cells, cells_per_block))
    return (
        zones.salting.copy(cell_rows)
        .join(blocks, ["cell_id", "salt"])
        .drop("cell_id", "salt")
    )


def as_single_zone_blocks(zone_rows: DataFrame) -> DataFrame:
    """Convert pre-averaged rows to the ``join_cells_to_blocks`` schema, treating each zone as a single-cell block."""
    block_cols = {
        BLOCK_ID: F.col("aoi_id"),
        "aoi_ids": F.array("aoi_id"),
        "weights": F.array(F.lit(1.0)),
    }
    return zone_rows.withColumns(block_cols).drop("aoi_id")


def repartition_and_explode_blocks(
    block_rows: DataFrame, n_partitions: int, day_col: str
) -> DataFrame:
    """Repartition by block and ``day_col``, then explode to one row per zone with its ``aoi_id`` and ``weight``.

    Downstream operations whose keys include the block and the day need no further shuffle.
    """
    per_zone = F.inline(F.arrays_zip("aoi_ids", "weights")).alias("aoi_id", "weight")
    return (
        block_rows.repartition(n_partitions, BLOCK_ID, day_col)
        .select("*", per_zone)
        .drop("aoi_ids", "weights")
    )


def get_block_key_columns(df: DataFrame) -> list[str]:
    """Return the columns to add to a per-zone key to reuse the block partitioning. They never split a group."""
    return [BLOCK_ID] if BLOCK_ID in df.columns else []

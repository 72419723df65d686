"""Map areas to weighted grid cells for zonal aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import select_by_key
from rainshed.functions.geometry import Box, Edge
from rainshed.functions.numbers import EPSILON, clamp
from rainshed.operators.pruning import KeyFilter
from rainshed.operators.shapes import slab_contains, split_into_slabs, with_edges
from rainshed.operators.skew import Salting, repartition_by_key
from rainshed.operators.spatial import join_boxes
from rainshed.session import materialize

RAIN_GRID, FORECAST_GRID = GRIDS = ("rain", "forecast")
# Cell side length in degrees.
CELL_SIDES = {RAIN_GRID: 0.05, FORECAST_GRID: 0.25}
CELL_TILE_DEGREES = 0.5

# Maps shapes and grid cells to rows of aoi_id, cell_id, grid_name and weight.
WeightingRule = Callable[[DataFrame, DataFrame], DataFrame]


def _join_slabs(cells: DataFrame, cell_box_col: str, shapes: DataFrame) -> DataFrame:
    """Join cells to the polygon slabs they intersect. The join stays parallel whichever side Spark broadcasts."""
    polygon_slabs = split_into_slabs(
        with_edges(shapes.where("kind = 'polygon'")), "aoi_id"
    )
    return join_boxes(
        polygon_slabs,
        "slab",
        repartition_by_key(cells, "cell_id"),
        cell_box_col,
        CELL_TILE_DEGREES,
    )


def _mean_height(low: Column, high: Column) -> Column:
    """Return the mean height along an edge from ``low`` to ``high``, with heights clamped to the cell's [0, 1]."""
    bottom = clamp(low, 0.0, 1.0)
    top = clamp(high, 0.0, 1.0)
    midpoint = (bottom + top) / 2
    overshoot = F.greatest(high - 1, F.lit(0.0))
    crosses_border = (bottom != top) & ((low < 0) | (high > 1))
    return F.when(
        crosses_border, ((top - bottom) * midpoint + overshoot) / (high - low)
    ).otherwise(midpoint)


def cover_weights(shapes: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Compute the exact coverage fraction per polygon and cell, as aoi_id, cell_id, grid_name and weight.

    By Green's theorem the covered area is a sum over edges: each westward edge adds the part of
    the cell south of it and each eastward edge subtracts it. This avoids polygon clipping, and
    Spark can partially aggregate the sum before the shuffle.
    """
    side = F.col("side")
    cell = Box.of("cell")
    slab = Box.of("slab")
    edge = Edge.of(F.col("edge"))
    cells = (
        grid_cells.withColumn("side", select_by_key(F.col("grid_name"), CELL_SIDES))
        .where(side.isNotNull())
        .withColumn("cell", Box.around(F.col("lon"), F.col("lat"), side).struct())
    )
    west = F.greatest(cell.xmin, slab.xmin)
    east = F.least(cell.xmax, slab.xmax)
    from_x, to_x = F.col("from_x"), F.col("to_x")
    heights = [(edge.y1 - cell.ymin + edge.rise_to(x)) / side for x in (from_x, to_x)]
    coverage = F.sum((from_x - to_x) / side * _mean_height(F.col("low"), F.col("high")))
    return (
        _join_slabs(cells, "cell", shapes)
        .withColumn("edge", F.explode("edges"))
        .withColumns(
            {"from_x": clamp(edge.x1, west, east), "to_x": clamp(edge.x2, west, east)}
        )
        .where(from_x != to_x)
        .withColumns({"low": F.least(*heights), "high": F.greatest(*heights)})
        .groupBy("aoi_id", "cell_id", "grid_name")
        .agg(F.least(F.nanvl(coverage, F.lit(0.0)), F.lit(1.0)).alias("weight"))
        .where(F.col("weight") > EPSILON)
    )


def centre_weights(shapes: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Assign weight 1 to each cell whose centre is inside a polygon. The schema matches ``cover_weights``."""
    x, y = F.col("lon"), F.col("lat")
    centres = grid_cells.withColumn("centre", Box.around(x, y).struct())
    return (
        _join_slabs(centres, "centre", shapes)
        .where(slab_contains(x, y))
        .select("aoi_id", "cell_id", "grid_name", F.lit(1.0).alias("weight"))
    )


def precomputed_weighting(stored_weights: DataFrame) -> WeightingRule:
    """Return a weighting rule that looks up the shapes' weights in a precomputed table."""
    return lambda shapes, grid_cells: stored_weights.join(shapes, "aoi_id", "semi")


@dataclass(frozen=True)
class Zones:
    """Areas grouped by shared time series. Aggregate a grid over ``cells``, then ``spread`` the result to all areas.

    Areas contained in the same single cell have identical values, and a cell can hold thousands
    of fields. They form one zone, represented by the smallest id; every other area is its own zone.
    Areas on a hot cell are salted so that no single cell or zone causes task skew.
    """

    weights: DataFrame
    cells: DataFrame
    members: DataFrame
    salting: Salting
    cell_ids: KeyFilter

    @classmethod
    def by_grid(cls, grid_names: Sequence[str], weights: DataFrame) -> dict[str, Zones]:
        """Build the zones for each grid from cell weights."""
        weights = weights.where(F.col("grid_name").isin(*grid_names)).select(
            "aoi_id", "cell_id", "grid_name", "weight"
        )
        areas_per_cell = weights.groupBy("grid_name", "cell_id").count()
        aggregates = (
            F.max("count").alias("most"),
            F.sum("count"),
            F.array(F.min("cell_id"), F.max("cell_id")),
        )
        grid_stats = areas_per_cell.groupBy("grid_name").agg(*aggregates).collect()
        cell_extents = {row.grid_name: row[2:] for row in grid_stats}
        salting = Salting(
            weights,
            ["cell_id"],
            most_rows=max((row.most for row in grid_stats), default=0),
        )
        area_stats = weights.groupBy("aoi_id", "grid_name").agg(
            F.min("cell_id").alias("first_cell"), F.count("*").alias("n_cells")
        )
        aoi_id = F.col("aoi_id")
        is_single_cell = F.col("n_cells") == 1
        representative_id = F.min(F.when(is_single_cell, aoi_id)).over(
            Window.partitionBy("cell_id", "salt")
        )
        zone_weights = materialize(
            salting.split(weights, "aoi_id")
            .join(area_stats, ["aoi_id", "grid_name"])
            .withColumn(
                "zone_id", F.when(is_single_cell, representative_id).otherwise(aoi_id)
            )
            .withColumn(
                "weight", F.when(is_single_cell, 1.0).otherwise(F.col("weight"))
            )
        )
        cells = zone_weights.where("aoi_id = zone_id")
        members = zone_weights.where("cell_id = first_cell")

        def build_zones(name: str) -> Zones:
            is_on_grid = F.col("grid_name") == name
            zone_cells = cells.where(is_on_grid).select(
                "aoi_id", "cell_id", "salt", "weight", "n_cells"
            )
            cell_ids = KeyFilter(zone_cells.select("cell_id"), cell_extents.get(name))
            zone_members = members.where(is_on_grid).select("aoi_id", "zone_id")
            return cls(
                weights.where(is_on_grid), zone_cells, zone_members, salting, cell_ids
            )

        return {name: build_zones(name) for name in grid_names}

    @classmethod
    def on_grid(cls, grid_name: str, weights: DataFrame) -> Zones:
        """Build the zones for a single grid from cell weights."""
        return cls.by_grid([grid_name], weights)[grid_name]

    def where(self, condition: Column) -> Zones:
        """Filter the zones by a condition on aoi_id or n_cells."""
        return replace(self, cells=self.cells.where(condition))

    def narrow(self, grid: DataFrame) -> DataFrame:
        """Prune grid cells that belong to no zone, where possible without a shuffle."""
        return self.cell_ids.narrow(grid)

    def cover(self, cell_rows: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Join each row to every zone covering its cell, adding the zone's aoi_id, weight and n_cells.

        ``only`` restricts the result to its combinations of aoi_id and ``cell_rows`` columns, such as a month.
        """
        cells = self.cells if only is None else self.cells.join(only, "aoi_id")
        replicated = self.salting.copy(cell_rows)
        return replicated.join(
            cells, [column for column in cells.columns if column in replicated.columns]
        ).drop("salt")

    def spread(self, zone_results: DataFrame) -> DataFrame:
        """Fan out each zone's result rows to all of its member areas."""
        area_results = zone_results.withColumnRenamed("aoi_id", "zone_id").join(
            self.members, "zone_id"
        )
        return area_results.select(*zone_results.columns)

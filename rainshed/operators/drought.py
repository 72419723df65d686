"""Temporal and spatial drought analysis based on observed and forecast SPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import first_matching_name
from rainshed.functions.dates import month_index
from rainshed.functions.geometry import Box
from rainshed.functions.numbers import round_for_comparison, weighted_mean
from rainshed.functions.scores import (
    EXTREME_DROUGHT,
    MODERATE_DROUGHT,
    SEVERE_DROUGHT,
    in_drought,
)
from rainshed.operators.components import with_components, with_node_ids
from rainshed.operators.shapes import with_surface
from rainshed.operators.skew import rebalance_by_key
from rainshed.operators.spatial import join_boxes
from rainshed.operators.zones import RAIN_GRID

# Cells whose centres are closer than this share a side; diagonal neighbours are further apart.
NEIGHBOUR_DEGREES = 0.06
# Edges are partitioned into spatial blocks of this size so that the same task contracts nearby edges.
BLOCK_DEGREES = 2


def find_drought_spells(observed: DataFrame) -> DataFrame:
    """Find each area's runs of consecutive drought months."""
    # Gaps and islands: month index minus row number is constant over consecutive months, so it identifies the run.
    run_id = month_index(F.col("month_start")) - F.row_number().over(
        Window.partitionBy("aoi_id").orderBy("month_start")
    )
    return (
        observed.where(in_drought(F.col("spi")))
        .withColumn("run", run_id)
        .groupBy("aoi_id", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            (-F.sum("spi")).alias("severity"),
            F.min("spi").alias("lowest_spi"),
        )
        .drop("run")
    )


def count_areas_by_drought_class(
    observed: DataFrame, listed_shapes: DataFrame
) -> DataFrame:
    """Count the areas in each drought class by month and area group (farmland, basins and 'all')."""
    area_group = F.explode(F.array_append("listings", "all")).alias("area_group")
    rounded_spi = F.col("level")
    return (
        observed.withColumn("level", round_for_comparison(F.col("spi")))
        .join(
            with_surface(listed_shapes).select("aoi_id", "surface", area_group),
            "aoi_id",
        )
        .groupBy("area_group", "month_start")
        .agg(
            F.count("*").alias("n_areas"),
            F.count(rounded_spi).alias("n_scored"),
            F.count_if(
                (rounded_spi > SEVERE_DROUGHT) & (rounded_spi <= MODERATE_DROUGHT)
            ).alias("n_moderate"),
            F.count_if(
                (rounded_spi > EXTREME_DROUGHT) & (rounded_spi <= SEVERE_DROUGHT)
            ).alias("n_severe"),
            F.count_if(rounded_spi <= EXTREME_DROUGHT).alias("n_extreme"),
            weighted_mean(
                (rounded_spi <= MODERATE_DROUGHT).cast("double"), F.col("surface")
            ).alias("dry_surface_share"),
        )
    )


def rank_driest_areas(observed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` areas with the lowest SPI per month. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("month_start").orderBy(
        round_for_comparison(F.col("spi")), "aoi_id"
    )
    return (
        observed.where("status = 'ok'")
        .select(
            "month_start",
            F.row_number().over(rank_window).alias("dry_rank"),
            "aoi_id",
            "tp",
            "spi",
        )
        .where(F.col("dry_rank") <= top_n)
    )


def derive_warnings(forecast: DataFrame) -> DataFrame:
    """Mark warnings as raised, kept or lifted by comparing consecutive forecasts for the same area and month."""
    window = Window.partitionBy("aoi_id", "valid_month").orderBy("init_date")
    lag_cols = {
        "previous_init": F.lag("init_date").over(window),
        "previous_spi": F.lag("spi").over(window),
    }
    is_dry = in_drought(F.col("spi"))
    was_dry = in_drought(F.col("previous_spi"))
    warning = first_matching_name(
        {"kept": is_dry & was_dry, "raised": is_dry, "lifted": was_dry}
    )
    return (
        forecast.where("spi IS NOT NULL")
        .withColumns(lag_cols)
        .where(is_dry | was_dry)
        .select(
            "aoi_id",
            "valid_month",
            "init_date",
            warning.alias("warning"),
            "spi",
            *lag_cols,
        )
    )


def _cell_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build spatial edges between adjacent cells and temporal edges to the same cell in the next month."""
    lon, lat = F.col("lon"), F.col("lat")
    buffered_cells = cells.select(
        "cell_id",
        lon,
        lat,
        Box.around(lon, lat, NEIGHBOUR_DEGREES).struct().alias("reach"),
    )
    sources = buffered_cells.withColumn(
        "block", F.xxhash64(F.floor(lon / BLOCK_DEGREES), F.floor(lat / BLOCK_DEGREES))
    )
    targets = buffered_cells.toDF("next_cell", "next_lon", "next_lat", "next_reach")
    distance = F.hypot(lon - F.col("next_lon"), lat - F.col("next_lat"))
    spatial_edges = (
        join_boxes(sources, "reach", targets, "next_reach", 4 * NEIGHBOUR_DEGREES)
        .where((F.col("cell_id") < F.col("next_cell")) & (distance < NEIGHBOUR_DEGREES))
        .selectExpr("cell_id", "block", "next_cell", "0 AS months_on")
    )
    return spatial_edges.unionByName(
        sources.selectExpr("cell_id", "block", "cell_id AS next_cell", "1 AS months_on")
    )


def find_drought_regions(cell_scores: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Find droughts as connected components of dry cell-months, with their extent, duration and mean SPI."""
    cells = grid_cells.where(F.col("grid_name") == RAIN_GRID)
    dry_months = cell_scores.where(in_drought(F.col("spi"))).join(
        cells, "cell_id", "semi"
    )
    nodes = with_node_ids(dry_months.select("cell_id", "month_start", "spi"))
    targets = nodes.selectExpr(
        "cell_id AS next_cell", "month_start AS next_month", "node AS neighbour"
    )
    edges = (
        nodes.join(_cell_adjacency_edges(cells), "cell_id")
        .withColumn("next_month", F.add_months("month_start", F.col("months_on")))
        .join(targets, ["next_cell", "next_month"])
        .select("block", "node", "neighbour")
    )
    return (
        with_components(nodes, rebalance_by_key(edges, "block"))
        .groupBy("component")
        .agg(
            F.min("month_start").alias("first_month"),
            F.min_by("cell_id", F.struct("month_start", "cell_id")).alias(
                "first_cell_id"
            ),
            F.max("month_start").alias("last_month"),
            F.count_distinct("cell_id").alias("n_cells"),
            F.count("*").alias("n_cell_months"),
            F.avg("spi").alias("mean_spi"),
        )
        .drop("component")
    )

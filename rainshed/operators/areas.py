"""Select the areas eligible for the rain jobs and assign non-basin areas to basins."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import (
    built_once,
    add_columns_without_inlining,
    first_matching_name,
    is_true,
    let,
)
from rainshed.functions.geometry import EDGES_TYPE, Box, shapes_intersect
from rainshed.operators.shapes import (
    with_surface_and_centroid,
    outline,
    parse_shapes,
    shape_hash,
    slab_contains,
    split_into_slabs,
    with_surface,
)
from rainshed.operators.skew import salted_join
from rainshed.operators.spatial import join_boxes
from rainshed.session import materialize

FARMLAND = "agricultural_area"
BASIN = "basin"
WATERBODY = "waterbody"
BASIN_TILE_DEGREES = 0.5
# Surface areas are rounded before comparison so that different representations of the same polygon tie.
SURFACE_AREA_DECIMALS = 12


@dataclass(frozen=True, eq=False)
class Region:
    """A polygon defined by exterior and interior rings of (longitude, latitude). Rings are implicitly closed."""

    rings: Sequence[Sequence[Sequence[float]]]

    @classmethod
    def from_box(cls, west: float, south: float, east: float, north: float) -> Region:
        """Create a region from a bounding box."""
        return cls((((west, south), (east, south), (east, north), (west, north)),))

    @classmethod
    def from_geojson(cls, text: str) -> Region:
        """Parse a region from a GeoJSON Polygon or MultiPolygon."""
        geometry = json.loads(text)
        if geometry.get("type") == "Polygon":
            return cls(geometry["coordinates"])
        if geometry.get("type") == "MultiPolygon":
            return cls(
                [ring for polygon in geometry["coordinates"] for ring in polygon]
            )
        raise ValueError("A region must be a GeoJSON Polygon or MultiPolygon.")

    @built_once
    def meets_shape(self) -> Column:
        """Check whether a shape intersects the region, including its boundary."""
        edges = [
            {
                "x1": float(start[0]),
                "y1": float(start[1]),
                "x2": float(end[0]),
                "y2": float(end[1]),
            }
            for ring in self.rings
            for start, end in zip(ring, [*ring[1:], ring[0]])
        ]
        xs = [edge["x1"] for edge in edges]
        ys = [edge["y1"] for edge in edges]
        bounds = Box(*map(F.lit, (min(xs), min(ys), max(xs), max(ys))))
        boundary = F.from_json(F.lit(json.dumps(edges)), EDGES_TYPE)
        return Box.of("box").meets(bounds) & let(
            outline(), lambda shape_edges: shapes_intersect(shape_edges, boundary)
        )


# Default region for selecting basins: west, south, east and north in degrees.
SOUTHERN_AFRICA = Region.from_box(
    8.722675794184317, -27.977835868645567, 43.35158204418432, -7.779492375505522
)


def has_label(label: str) -> Column:
    """Check whether ``labels`` contains an exact match for ``label``. The result is never null."""
    return is_true(F.array_contains("labels", label))


def takes_rain() -> Column:
    """Check whether an area has a label that the rain jobs support: farmland or basin."""
    return has_label(FARMLAND) | has_label(BASIN)


def shapes_with_listings(
    areas: DataFrame, region: Region = SOUTHERN_AFRICA, *extra_cols: Column
) -> DataFrame:
    """Parse area shapes and add ``listings``. Farmland is listed anywhere, a basin only if it intersects the region."""
    listings = F.array(
        F.when(has_label(FARMLAND), FARMLAND),
        F.when(has_label(BASIN) & region.meets_shape(), BASIN),
    )
    return add_columns_without_inlining(
        parse_shapes(areas, shape_hash(), *extra_cols),
        listings=F.array_compact(listings),
    )


def filter_listed_areas(shapes: DataFrame) -> DataFrame:
    """Keep areas with at least one listing. The redundant label filter lets Spark skip other areas' geometry."""
    return shapes.where(takes_rain() & (F.size("listings") > 0))


def explode_listings(listed_shapes: DataFrame) -> DataFrame:
    """Return one row per area and listing."""
    return listed_shapes.select("aoi_id", F.explode("listings").alias("listed_as"))


def get_rain_skip_reasons(listed_shapes: DataFrame) -> DataFrame:
    """Return the ``reason`` the rain jobs skip each area (label, geometry or region), or null if it is eligible."""
    skip_conditions = {
        "label": ~takes_rain(),
        "geometry": F.col("kind") != "polygon",
        "region": F.size("listings") == 0,
    }
    return listed_shapes.select(
        "aoi_id", first_matching_name(skip_conditions).alias("reason")
    )


def assign_basins(shapes: DataFrame, *extra_cols: str) -> DataFrame:
    """For each non-basin area, count the basins that contain its centroid and select the smallest."""
    x, y = F.col("centroid_x"), F.col("centroid_y")
    non_basins = with_surface_and_centroid(shapes.where(~has_label(BASIN))).where(
        x.isNotNull()
    )
    centroids = materialize(
        non_basins.select(
            "aoi_id", *extra_cols, x, y, Box.around(x, y).struct().alias("spot")
        )
    )
    basins = with_surface(
        shapes.where(has_label(BASIN) & (F.col("kind") == "polygon"))
    ).select(
        F.col("aoi_id").alias("basin_id"),
        F.round("surface", SURFACE_AREA_DECIMALS).alias("size"),
        "box",
        "edges",
    )
    join = partial(salted_join, row_id="aoi_id")
    basin_matches = (
        join_boxes(
            centroids,
            "spot",
            split_into_slabs(basins, "basin_id", "size"),
            "slab",
            BASIN_TILE_DEGREES,
            join,
        )
        .where(slab_contains(x, y))
        .groupBy("aoi_id")
        .agg(
            F.min_by("basin_id", F.struct("size", "basin_id")).alias("basin_id"),
            F.count("*").alias("n_basins"),
        )
    )
    return (
        centroids.select("aoi_id", *extra_cols)
        .join(basin_matches, "aoi_id", "left")
        .fillna({"n_basins": 0})
    )

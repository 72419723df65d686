"""Parse GeoJSON geometry into shapes that Spark can measure and join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions import geometry
from rainshed.functions.columns import (
    built_once,
    select_by_key,
    add_columns_without_inlining,
    let,
)
from rainshed.functions.documents import (
    OVERSIZED,
    as_string,
    exceeds_limits,
    build_object_schema,
    parse_strict,
)
from rainshed.functions.geometry import Box
from rainshed.operators.skew import repartition_by_key

SHAPE_KEY = ["aoi_id", "shape_hash"]
MIN_RING_POINTS = 4
# GeoJSON types, keyed by the nesting depth of their coordinates.
GEOMETRY_TYPES = {1: "Point", 3: "Polygon", 4: "MultiPolygon"}


def _null_if_malformed(polygons: Column, is_point_geometry: Column) -> Column:
    def is_valid_point(point: Column) -> Column:
        return (F.size(point) == 2) & (F.get(point, 0) + F.get(point, 1)).isNotNull()

    def is_valid_ring(ring: Column) -> Column:
        return (is_point_geometry | (F.size(ring) >= MIN_RING_POINTS)) & F.forall(
            ring, is_valid_point
        )

    return F.when(
        F.forall(
            polygons, lambda rings: (F.size(rings) > 0) & F.forall(rings, is_valid_ring)
        ),
        polygons,
    )


def with_coordinates(df: DataFrame, coordinates: Column) -> DataFrame:
    """Validate VARIANT coordinates and add ``form`` and ``polygons``.

    ``form`` is the GeoJSON type inferred from the nesting depth: Point, Polygon or MultiPolygon. All are
    normalized to a MultiPolygon, with a point stored as a single-point ring. Both columns are null for other input.
    """
    coords_json = F.col("numbers")
    depth = F.col("depth")
    is_numeric = ~coords_json.rlike('["{a-z]')
    prefix, suffix = (
        F.repeat(F.lit(bracket), max(GEOMETRY_TYPES) - depth) for bracket in "[]"
    )
    multipolygon_json = F.when(
        depth.isin(list(GEOMETRY_TYPES)), F.concat(prefix, coords_json, suffix)
    )
    parsed_polygons = F.from_json(
        multipolygon_json, "array<array<array<array<double>>>>"
    )
    validated = add_columns_without_inlining(
        df,
        numbers=F.to_json(coordinates),
        depth=F.when(is_numeric, F.length(F.regexp_extract(coords_json, r"^\[*", 0))),
        polygons=let(
            parsed_polygons, lambda polygons: _null_if_malformed(polygons, depth == 1)
        ),
    )
    geometry_type = F.when(
        F.col("polygons").isNotNull(), select_by_key(depth, GEOMETRY_TYPES)
    )
    return validated.withColumn("form", geometry_type).drop("numbers", "depth")


def shape_hash() -> Column:
    """Hash an area's geometry. Measurements are stored with this hash and are valid only for that geometry."""
    return F.xxhash64("geometry").alias("shape_hash")


def parse_shapes(areas: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Parse each area's geometry into one row with aoi_id, labels, kind, box and polygons.

    ``kind`` is polygon, point, unusable, or oversized if the text exceeds the JSON parser's limits.
    """
    parsed = add_columns_without_inlining(
        areas,
        document=parse_strict(
            F.col("geometry"), build_object_schema("type", "coordinates")
        ),
    )
    geometry_type = F.col("form")
    is_usable = F.col("kind").isin("point", "polygon")
    is_oversized = F.isnull("document") & exceeds_limits(F.col("geometry"))
    kind = F.when(geometry_type == "Point", "point").otherwise("polygon")
    shapes = add_columns_without_inlining(
        with_coordinates(parsed, F.col("document.coordinates")),
        kind=F.when(geometry_type == as_string(F.col("document.type")), kind)
        .when(is_oversized, OVERSIZED)
        .otherwise("unusable"),
        box=F.when(is_usable, geometry.bounding_box(F.col("polygons"))),
    )
    polygons = F.when(is_usable, F.col("polygons")).alias("polygons")
    return shapes.select("aoi_id", "labels", "kind", "box", polygons, *passthrough_cols)


@built_once
def outline() -> Column:
    """Return the oriented edges of a shape's ``polygons``."""
    return geometry.oriented_edges(F.col("polygons"))


def with_edges(shapes: DataFrame) -> DataFrame:
    """Add each shape's oriented ``edges``."""
    return add_columns_without_inlining(shapes, edges=outline())


def with_surface(shapes: DataFrame) -> DataFrame:
    """Add edges and ``surface``, the area of the exterior rings minus their holes."""
    return add_columns_without_inlining(
        with_edges(shapes), surface=geometry.surface(F.col("edges"), F.col("box.ymin"))
    )


def with_surface_and_centroid(shapes: DataFrame) -> DataFrame:
    """Add edges, surface, centroid_x and centroid_y."""
    box = Box.of("box")
    is_point = F.col("kind") == "point"
    x, y = geometry.compute_centroid(F.col("edges"), box, F.col("surface"))
    return with_surface(shapes).withColumns(
        {
            "centroid_x": F.when(is_point, box.xmin).otherwise(x),
            "centroid_y": F.when(is_point, box.ymin).otherwise(y),
        }
    )


def split_into_slabs(shapes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split shapes with edges into north-south slabs, returning ``passthrough_cols``, ``slab`` (a box) and its edges.

    For a detailed shape with n edges, a point or cell is then tested against roughly sqrt(n) edges
    instead of all of them, and a very large basin becomes many rows that are distributed across tasks.
    """
    box = Box.of("box")
    n_slabs = F.col("n_slabs")
    slab_no = F.col("slab_no")

    def get_boundary_x(index: Column) -> Column:
        return F.when(index == n_slabs, box.xmax).otherwise(
            box.xmin + (box.xmax - box.xmin) * index / n_slabs
        )

    with_slab_count = shapes.withColumn("n_slabs", F.ceil(F.sqrt(F.size("edges")) / 3))
    slabs = add_columns_without_inlining(
        with_slab_count.withColumn("slab_no", F.explode(F.sequence(F.lit(1), n_slabs))),
        slab=Box(
            get_boundary_x(slab_no - 1), box.ymin, get_boundary_x(slab_no), box.ymax
        ).struct(),
        slab_edges=geometry.filter_edges_by_longitude(
            F.col("edges"), F.col("slab.xmin"), F.col("slab.xmax")
        ),
    )
    return repartition_by_key(
        slabs.select(*passthrough_cols, "slab", F.col("slab_edges").alias("edges")),
        *passthrough_cols,
        "slab",
    )


def slab_contains(x: Column, y: Column) -> Column:
    """Check whether a point within a slab's box is inside its shape. A shared boundary belongs to the eastern slab."""
    return (x < F.col("slab.xmax")) & geometry.contains_point(F.col("edges"), x, y)

"""Planar geometry on coordinates in degrees.

``polygons`` are nested arrays as in a GeoJSON MultiPolygon, and ``edges`` are an array of structs (x1,
y1, x2, y2) covering all rings of a shape.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainshed.functions.columns import let

EDGES_TYPE = "array<struct<x1: double, y1: double, x2: double, y2: double>>"


class Box(NamedTuple):
    """An axis-aligned bounding box."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def of(cls, col_name: str) -> Box:
        """Create a box from a struct column."""
        return cls(*(F.col(f"{col_name}.{field}") for field in cls._fields))

    @classmethod
    def around(cls, x: Column, y: Column, side: Column | float = 0.0) -> Box:
        """Create a square with the given centre and side length. Defaults to a single point."""
        half_side = side / 2
        return cls(x - half_side, y - half_side, x + half_side, y + half_side)

    def struct(self) -> Column:
        """Convert the box to a struct column."""
        return F.struct(*(bound.alias(name) for name, bound in self._asdict().items()))

    def meets(self, other: Box) -> Column:
        """Check whether the boxes intersect, boundaries included."""
        overlaps_x = (self.xmin <= other.xmax) & (other.xmin <= self.xmax)
        return overlaps_x & (self.ymin <= other.ymax) & (other.ymin <= self.ymax)

    def covers(self, inner: Box) -> Column:
        """Check whether this box fully contains another, boundaries included."""
        covers_x = (self.xmin <= inner.xmin) & (inner.xmax <= self.xmax)
        return covers_x & (self.ymin <= inner.ymin) & (inner.ymax <= self.ymax)


class Edge(NamedTuple):
    """A directed line segment from (x1, y1) to (x2, y2)."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, element: Column) -> Edge:
        """Create an edge from an element of an ``edges`` array."""
        return cls(*(element[name] for name in cls._fields))

    def struct(self) -> Column:
        """Convert the edge to a struct column."""
        return F.struct(*(coord.alias(name) for name, coord in self._asdict().items()))

    def flipped(self) -> Edge:
        """Return the edge with its direction reversed."""
        return Edge(self.x2, self.y2, self.x1, self.y1)

    def box(self) -> Box:
        """Return the edge's bounding box."""
        xs, ys = (self.x1, self.x2), (self.y1, self.y2)
        return Box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))

    def side_of(self, x: Column, y: Column) -> Column:
        """Return 1 if the point is left of the directed edge, -1 if right and 0 if collinear."""
        return F.sign(
            (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)
        )

    def spans(self, x: Column) -> Column:
        """Check whether the edge crosses a longitude. Only the western end is inclusive, so a vertex counts once."""
        return (self.x1 <= x) != (self.x2 <= x)

    def rise_to(self, x: Column) -> Column:
        """Interpolate the northward offset from the edge's start point at a longitude."""
        return (self.y2 - self.y1) * F.try_divide(x - self.x1, self.x2 - self.x1)

    def touches(self, other: Edge) -> Column:
        """Check whether the edges intersect, endpoints included."""

        def separates(line: Edge, segment: Edge) -> Column:
            return (
                line.side_of(segment.x1, segment.y1)
                * line.side_of(segment.x2, segment.y2)
                <= 0
            )

        return (
            self.box().meets(other.box())
            & separates(self, other)
            & separates(other, self)
        )


def bounding_box(polygons: Column) -> Column:
    """Return the bounding box of all vertices, including those of holes."""
    points = F.flatten(F.flatten(polygons))
    xs = F.transform(points, lambda point: point[0])
    ys = F.transform(points, lambda point: point[1])
    box = Box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))
    return F.when(polygons.isNotNull(), box.struct())


def oriented_edges(polygons: Column) -> Column:
    """Close all rings and return their edges, with exterior rings anticlockwise and holes clockwise."""

    def build_ring_edges(ring: Column, ring_index: Column) -> Column:
        def build_edge(point: Column, index: Column) -> Column:
            next_point = ring[(index + 1) % F.size(ring)]
            return Edge(point[0], point[1], next_point[0], next_point[1]).struct()

        def orient(edges: Column) -> Column:
            flipped = F.transform(edges, lambda edge: Edge.of(edge).flipped().struct())
            return F.when(
                (surface(edges, ring[0][1]) >= 0) == (ring_index == 0), edges
            ).otherwise(flipped)

        return let(F.transform(ring, build_edge), orient)

    return F.flatten(
        F.transform(
            polygons, lambda rings: F.flatten(F.transform(rings, build_ring_edges))
        )
    )


def _boundary_integral(
    edges: Column, mean_integrand: Callable[[Edge], Column]
) -> Column:
    def accumulate(acc: Column, element: Column) -> Column:
        edge = Edge.of(element)
        return acc + (edge.x1 - edge.x2) * mean_integrand(edge)

    return F.aggregate(edges, F.lit(0.0), accumulate)


def surface(edges: Column, base_y: Column) -> Column:
    """Compute the signed area within edges. Heights are relative to a nearby ``base_y`` to preserve precision."""
    return _boundary_integral(
        edges, lambda edge: ((edge.y1 - base_y) + (edge.y2 - base_y)) / 2
    )


def compute_centroid(edges: Column, box: Box, area: Column) -> tuple[Column, Column]:
    """Compute a shape's centroid (longitude, latitude) from its oriented edges, bounding box and area."""

    def to_local_coords(edge: Edge) -> Edge:
        return Edge(
            edge.x1 - box.xmin,
            edge.y1 - box.ymin,
            edge.x2 - box.xmin,
            edge.y2 - box.ymin,
        )

    def x_moment(edge: Edge) -> Column:
        x1, y1, x2, y2 = to_local_coords(edge)
        return (x1 * (2 * y1 + y2) + x2 * (y1 + 2 * y2)) / 6

    def y_moment(edge: Edge) -> Column:
        _, y1, _, y2 = to_local_coords(edge)
        return (y1 * y1 + y1 * y2 + y2 * y2) / 6

    x_offset, y_offset = (
        F.try_divide(_boundary_integral(edges, moment), area)
        for moment in (x_moment, y_moment)
    )
    return box.xmin + x_offset, box.ymin + y_offset


def filter_edges_by_longitude(edges: Column, west: Column, east: Column) -> Column:
    """Keep the edges that overlap a longitude range. No other edges affect points and cells in that range."""

    def overlaps_range(edge: Column) -> Column:
        xs = edge["x1"], edge["x2"]
        return (F.greatest(*xs) >= west) & (F.least(*xs) <= east)

    return F.filter(edges, overlaps_range)


def crossings(edges: Column, x: Column) -> Column:
    """Return the latitudes at which the edges cross a longitude."""
    crossing_edges = F.filter(edges, lambda edge: Edge.of(edge).spans(x))
    return F.transform(
        crossing_edges, lambda edge: edge["y1"] + Edge.of(edge).rise_to(x)
    )


def is_inside(latitudes: Column, y: Column) -> Column:
    """Apply the even-odd rule: a point is inside, and not in a hole, if an odd number of ``crossings`` lie north."""
    return F.size(F.filter(latitudes, lambda crossing: crossing > y)) % 2 == 1


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point lies inside a shape, using ray casting."""
    return is_inside(crossings(edges, x), y)


def shapes_intersect(edges: Column, other_edges: Column) -> Column:
    """Check whether two shapes intersect: one contains a vertex of the other, or their boundaries intersect."""

    def has_vertex_in(shape: Column, other: Column) -> Column:
        return F.exists(
            shape, lambda edge: contains_point(other, edge["x1"], edge["y1"])
        )

    def intersects_other(edge: Column) -> Column:
        return F.exists(
            other_edges, lambda other: Edge.of(edge).touches(Edge.of(other))
        )

    return (
        has_vertex_in(edges, other_edges)
        | has_vertex_in(other_edges, edges)
        | F.exists(edges, intersects_other)
    )

"""Test geometries, cell coverage and bounding box joins against exact or brute-force reference implementations."""

import json
import math
from fractions import Fraction
from itertools import product
from random import Random

import pytest

from rainshed.operators.areas import (
    Region,
    assign_basins,
    explode_listings,
    shapes_with_listings,
)
from rainshed.operators.shapes import with_surface_and_centroid, parse_shapes
from rainshed.operators.spatial import join_boxes
from rainshed.operators.zones import CELL_SIDES, cover_weights
from tests.rows import area, listed, polygon, rectangle


def make_star_ring(rng, x, y, radius, n_points):
    angles = [2 * math.pi * n / n_points for n in range(n_points)]
    radii = [radius * rng.uniform(0.6, 1) for _ in angles]
    ring = [
        [x + r * math.cos(angle), y + r * math.sin(angle)]
        for angle, r in zip(angles, radii)
    ]
    return ring[:: rng.choice([1, -1])]


def compute_clipped_area(ring, lon, lat, side):
    """Return the area of the ring clipped to the cell, using Sutherland-Hodgman clipping with exact fractions."""
    points = [
        (Fraction(x) - Fraction(lon), Fraction(y) - Fraction(lat)) for x, y in ring
    ]
    for axis, sign in product((0, 1), (1, -1)):
        clipped = []
        for a, b in zip(points, points[1:] + points[:1]):
            dist_a, dist_b = (
                sign * point[axis] - Fraction(side) / 2 for point in (a, b)
            )
            if dist_a <= 0:
                clipped.append(a)
            if dist_a * dist_b < 0:
                clipped.append(
                    tuple(
                        p + (q - p) * dist_a / (dist_a - dist_b) for p, q in zip(a, b)
                    )
                )
        points = clipped
    return (
        abs(
            sum(
                a[0] * b[1] - b[0] * a[1]
                for a, b in zip(points, points[1:] + points[:1])
            )
        )
        / 2
    )


def test_cover_weights_match_exact_clipping(inputs_of):
    rng = Random(3)
    shapes = {
        aoi_id: [
            make_star_ring(rng, 170.01, -45.02, radius, n_points),
            make_star_ring(rng, 170.01, -45.02, radius / 4, 5),
        ]
        for aoi_id, (radius, n_points) in enumerate(
            [(0.0004, 6), (0.03, 9), (0.12, 40), (0.14, 300)]
        )
    }
    centres = [
        ("rain", 169.875 + 0.05 * i, -45.175 + 0.05 * j)
        for i, j in product(range(7), repeat=2)
    ]
    centres += [
        ("forecast", 169.9 + 0.25 * i, -45.1 + 0.25 * j)
        for i, j in product(range(2), repeat=2)
    ]
    inputs = inputs_of(
        areas=[area(aoi_id, polygon(*rings)) for aoi_id, rings in shapes.items()],
        grid_cells=[
            dict(cell_id=n, grid_name=grid, lon=lon, lat=lat)
            for n, (grid, lon, lat) in enumerate(centres)
        ],
    )
    expected = {}
    for (aoi_id, rings), (cell_id, (grid, lon, lat)) in product(
        shapes.items(), enumerate(centres)
    ):
        exterior_area, hole_area = (
            compute_clipped_area(ring, lon, lat, CELL_SIDES[grid]) for ring in rings
        )
        if (weight := (exterior_area - hole_area) / CELL_SIDES[grid] ** 2) > 1e-9:
            expected[aoi_id, cell_id] = weight

    weights = cover_weights(
        parse_shapes(inputs.read("areas")), inputs.read("grid_cells")
    ).collect()
    assert {(row.aoi_id, row.cell_id): row.weight for row in weights} == pytest.approx(
        expected, rel=1e-8
    )


def test_area_and_centroid_ignore_ring_orientation_start_and_closure(inputs_of):
    exterior = rectangle(0, 0, 4, 2)
    hole = rectangle(2, 0.5, 3, 1.5)
    ring_variants = [
        (exterior, hole),
        (exterior[::-1], hole),
        (exterior[2:4] + exterior[:2], hole[::-1]),
    ]
    areas_df = inputs_of(
        areas=[area(n, polygon(*rings)) for n, rings in enumerate(ring_variants)]
    ).read("areas")
    measures = listed(
        with_surface_and_centroid(parse_shapes(areas_df)),
        "surface",
        "centroid_x",
        "centroid_y",
    )
    assert measures == [pytest.approx((7, (8 * 2 - 2.5) / 7, 1))] * 3


@pytest.mark.parametrize("tile", [0.25, 1.0])
def test_box_join_finds_each_pair_once_at_every_size(spark, tile):
    rng = Random(5)

    def make_boxes():
        corners = [
            (rng.randrange(-80, 80) / 4, rng.randrange(-80, 80) / 4) for _ in range(250)
        ]
        sizes = [0, 0, 0.01, 0.25, 1, 3, 8, 8.25, 32, 33, 500]
        bboxes = [
            (x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners
        ]
        return list(
            enumerate(
                [*bboxes, (-1e300, -1e300, 1e300, 1e300), (400.0, 0.0, 401.0, 1.0)]
            )
        )

    def intersects(a, b):
        return all(a[axis] <= b[axis + 2] and b[axis] <= a[axis + 2] for axis in (0, 1))

    left_rows, right_rows = make_boxes(), make_boxes()
    bbox_type = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
    left_df = spark.createDataFrame(left_rows, f"i int, a {bbox_type}")
    right_df = spark.createDataFrame(right_rows, f"j int, b {bbox_type}")
    expected = [
        (i, j) for (i, a), (j, b) in product(left_rows, right_rows) if intersects(a, b)
    ]
    assert listed(join_boxes(left_df, "a", right_df, "b", tile), "i", "j") == expected


def test_region_filter_supports_arbitrary_polygons(inputs_of):
    l_shape = [[0, 0], [10, 0], [10, 4], [4, 4], [4, 10], [0, 10]]
    region = Region.from_geojson(polygon(l_shape, rectangle(1, 1, 3, 3)))
    intersecting = {
        "inside": rectangle(5, 1, 6, 2),
        "around": rectangle(-5, -5, 20, 20),
        "crossing without a corner inside": rectangle(-1, 6, 5, 7),
        "touching at a corner": rectangle(10, 4, 11, 5),
    }
    disjoint = {
        "in the hole": rectangle(1.5, 1.5, 2, 2),
        "in the notch": rectangle(5, 5, 9, 9),
    }
    rows = [
        area(n, polygon(ring), "basin")
        for n, ring in enumerate((intersecting | disjoint).values())
    ]
    rows.append(
        area(99, polygon(rectangle(-9, -9, 30, 30), rectangle(-1, -1, 11, 11)), "basin")
    )
    listing_df = explode_listings(
        shapes_with_listings(inputs_of(areas=rows).read("areas"), region)
    )
    assert listed(listing_df, "aoi_id") == [(n,) for n in range(len(intersecting))]


def test_region_rejects_non_polygon_geometry():
    with pytest.raises(ValueError, match="Polygon"):
        Region.from_geojson('{"type": "Point", "coordinates": [0, 0]}')


def test_centroid_on_slab_boundary_is_counted_once(inputs_of):
    zigzag_ring = [[x, x % 2] for x in range(13)] + [[12, 9], [0, 9]]
    points = [
        area(x, json.dumps({"type": "Point", "coordinates": [x, 5]}))
        for x in range(1, 12)
    ]
    areas_df = inputs_of(
        areas=[area(100, polygon(zigzag_ring), "basin"), *points]
    ).read("areas")
    assert listed(assign_basins(parse_shapes(areas_df))) == [
        (x, 100, 1) for x in range(1, 12)
    ]


def test_tie_between_equivalent_basins_resolves_to_smallest_id(inputs_of):
    ring = [
        [20.1 + 0.7 * math.cos(angle), -19.3 + 0.3 * math.sin(angle)]
        for angle in range(6)
    ]
    ring_variants = [
        (ring[start:] + ring[:start])[::direction]
        for start in range(6)
        for direction in (1, -1)
    ]
    field = area(99, polygon(rectangle(20.0, -19.3, 20.1, -19.2)))
    for id_offset in (0, 5):
        basins = [
            area((i - id_offset) % 12, polygon(variant), "basin")
            for i, variant in enumerate(ring_variants)
        ]
        assert listed(
            assign_basins(parse_shapes(inputs_of(areas=[*basins, field]).read("areas")))
        ) == [(99, 0, 12)]

"""Test connected components, drainage and row numbering against brute-force implementations."""

import math
from collections import defaultdict
from itertools import pairwise, product
from random import Random
from statistics import fmean

import pytest

from rainshed.operators import water
from rainshed.operators.components import connected_components
from rainshed.operators.drainage import DrainageNetwork, trace_catchments
from rainshed.operators.numbering import with_global_row_number, with_group_row_number
from rainshed.operators.patches import filter_usable_patches
from rainshed.operators.water_bodies import find_water_bodies
from tests.rows import listed


def find_connected_components(nodes, get_neighbours):
    """Yield each connected component as a list of nodes, using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        yield component


def bodies_of(water_pixels):
    def get_neighbours(pixel):
        *image_key, y, x = pixel
        return [
            (*image_key, y + dy, x + dx)
            for dy, dx in ((0, 1), (1, 0), (0, -1), (-1, 0))
        ]

    return sorted(
        (
            *min(body),
            len(body),
            max(p[2] for p in body),
            min(p[3] for p in body),
            max(p[3] for p in body),
        )
        for body in find_connected_components(water_pixels, get_neighbours)
    )


def test_connected_components_handles_chains_hubs_and_random_edges_in_small_batches(
    spark, configured
):
    rng = Random(2)
    edges = [
        *pairwise(range(600)),
        *((-1, leaf) for leaf in range(1_000, 1_500)),
        (2**63 - 1, -(2**63)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(350)
    ]
    rng.shuffle(edges)
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)

    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    components = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "node bigint, neighbour bigint")
    for node, component in listed(connected_components(edges_df, links_per_step=300)):
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, find_connected_components(neighbours, neighbours.get))
    )
    assert all(component in members for component, members in components.items())


def test_only_edges_between_shared_roots_are_coalesced_to_one_partition(
    spark, monkeypatch
):
    pairs = [
        [(2 * i, 2 * i + 1) for i in range(start, start + 100)] for start in (0, 100)
    ]
    chain = list(pairwise(range(1_000, 1_021)))
    partitions_rdd = spark.sparkContext.parallelize(
        [pairs[0] + chain[::2], pairs[1] + chain[1::2]], 2
    )
    edges_df = spark.createDataFrame(
        partitions_rdd.flatMap(list), "node bigint, neighbour bigint"
    )
    coalesced_nodes = set()
    original_coalesce = type(edges_df).coalesce

    def spy_coalesce(df, n_partitions):
        coalesced_nodes.update(node for edge in df.collect() for node in edge)
        return original_coalesce(df, n_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", spy_coalesce)
    components = defaultdict(list)
    for node, component in listed(connected_components(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [
        *map(list, pairs[0] + pairs[1]),
        list(range(1_000, 1_021)),
    ]
    assert coalesced_nodes and coalesced_nodes <= set(range(1_000, 1_021))


def test_drought_regions_match_flood_fill(dataset):
    cells = [
        cell
        for cell in dataset.expected("grid_cells").to_pylist()
        if cell["grid_name"] == "rain"
    ]
    centres = {cell["cell_id"]: (cell["lon"], cell["lat"]) for cell in cells}
    dry_cells = {
        (row["month_start"].year * 12 + row["month_start"].month, row["cell_id"]): row
        for row in dataset.expected("cell_spi_map").to_pylist()
        if row["cell_id"] in centres
        and row["spi"] is not None
        and round(row["spi"], 6) <= -1
    }

    def get_neighbours(node):
        month, cell = node
        spatial_neighbours = [
            (month, other)
            for other in centres
            if math.dist(centres[cell], centres[other]) < 0.06
        ]
        return [*spatial_neighbours, (month - 1, cell), (month + 1, cell)]

    expected = {
        (dry_cells[min(region)]["month_start"], min(region)[1]): [
            dry_cells[max(region)]["month_start"],
            len({cell for _, cell in region}),
            len(region),
            pytest.approx(fmean(dry_cells[node]["spi"] for node in region)),
        ]
        for region in find_connected_components(dry_cells, get_neighbours)
    }
    rows = [list(row.values()) for row in dataset.actual("drought_regions").to_pylist()]
    assert len(rows) == len(expected) > 0
    assert {tuple(row[:2]): row[2:] for row in rows} == expected


def test_water_bodies_match_flood_fill(dataset):
    image_keys = {
        (row["aoi_id"], row["scene_id"])
        for row in dataset.expected("water_extent_events").to_pylist()
    }
    pixels = (
        dataset.expected("pixel_readings")
        .select(["aoi_id", "scene_id", "y", "x", "water"])
        .to_pylist()
    )
    water_pixels = [
        tuple(p.values())[:4]
        for p in pixels
        if p["water"] and (p["aoi_id"], p["scene_id"]) in image_keys
    ]
    assert water_pixels
    assert sorted(
        tuple(row.values()) for row in dataset.actual("water_bodies").to_pylist()
    ) == bodies_of(water_pixels)


def test_water_bodies_merge_across_patches_and_tiles(inputs_of):
    rng, size, n_patches = Random(4), 7, 9
    side = size * n_patches - 2
    water_pixels = {
        (1, 2, y, x) for y in range(side) for x in range(side) if rng.random() < 0.6
    }
    patches = []
    for row, column in product(range(n_patches), repeat=2):
        coords = [
            (row * size + i // size, column * size + i % size)
            for i in range(size * size)
        ]
        green = [
            900 if (1, 2, *coord) in water_pixels or max(coord) >= side else 100
            for coord in coords
        ]
        layout = dict(
            patch_row=row,
            patch_col=column,
            patch_size=size,
            height=side,
            width=side,
            resolution_m=10,
        )
        patches.append(
            dict(aoi_id=1, scene_id=2, green=green, nir=[500] * size**2, **layout)
        )
    blocks_df = water.mask_blocks(
        filter_usable_patches(inputs_of(scene_patches=patches).read("scene_patches"))
    )
    assert listed(find_water_bodies(blocks_df, tile_blocks=2)) == bodies_of(
        water_pixels
    )


def trace_downstream_path(edges, start):
    path = [start]
    while edges[path[-1]] in edges and edges[path[-1]] not in path:
        path.append(edges[path[-1]])
    return path


def test_trace_catchments_handles_long_chains_cycles_and_hubs(spark):
    rng = Random(6)
    edges = (
        {n: n + 1 for n in range(64)}
        | {n: 100 + (n + 1) % 19 for n in range(100, 119)}
        | {200: 200, 201: None}
    )
    edges |= (
        {n: n + 1 for n in range(300, 340)}
        | {340: 105}
        | dict.fromkeys(range(400, 500), 7)
    )
    edges |= {n: rng.randrange(500, 620) for n in range(500, 600)}
    paths = {start: trace_downstream_path(edges, start) for start in edges}
    expected = [
        (
            start,
            *((None, None) if edges[path[-1]] in edges else (path[-1], len(path) - 1)),
            sum(start in other_path[1:] for other_path in paths.values()),
        )
        for start, path in sorted(paths.items())
    ]
    assert (
        listed(
            trace_catchments(
                spark.createDataFrame(edges.items(), "aoi_id bigint, drains_to bigint")
            )
        )
        == expected
    )


def test_network_without_edges_has_no_upstream_areas(spark):
    areas_df = spark.createDataFrame(
        [(1, None), (2, 404)], "aoi_id bigint, drains_to bigint"
    )
    network = DrainageNetwork(areas_df)
    assert listed(network.outlets()) == [(1, 1, 0), (2, 2, 0)]
    assert network.upstream_sums(areas_df.select("aoi_id")).isEmpty()


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = Random(1).sample(range(-5_000, 5_000), 1_500)
    numbered_df = with_global_row_number(
        spark.createDataFrame(zip(values), "value int"), ["value"], "position"
    )
    assert listed(numbered_df, "position", "value") == list(
        enumerate(sorted(values), 1)
    )


def test_group_row_numbers_are_consecutive_across_sections(spark):
    df = spark.range(90).selectExpr("id", "id % 2 AS side", "id DIV 25 AS section")
    numbered_df = with_group_row_number(df, ["side"], "section", ["id"], "position")
    assert listed(numbered_df, "id", "position") == [(n, n // 2 + 1) for n in range(90)]

"""Synthetic edge-case rows for every input table. All data, including the malformed text, is made up for the tests."""

from __future__ import annotations

import base64
import json
import math
from datetime import date, timedelta
from itertools import product
from random import Random

from tests.rows import area, at, polygon, rectangle

NAN, INF = math.nan, math.inf
FARM = "agricultural_area"
BASIN = "basin"
LAKE = "waterbody"
S2 = "sentinel-s2-l2a-cogs"
LANDSAT = "landsat-c2l2-sr"
RADAR = "sentinel-1"
DESERT_CELL, STEADY_CELL, SEA_CELL = 6, 7, 8
MONTHS = [
    date(1980, 12, 1),
    date(1981, 1, 1),
    date(1992, 12, 1),
    date(1993, 1, 1),
    date(2018, 1, 1),
    date(2018, 2, 1),
]
MONTHS += [
    date(year, month, 1)
    for year in (2019, 2020)
    for month in range(1, 13)
    if (year, month) != (2019, 6)
]
MONTHS += [date(2021, 1, 1)]


def _make_areas() -> list[dict]:
    concave = [
        [20.01, -19.99],
        [20.14, -19.99],
        [20.07, -19.96],
        [20.13, -19.91],
        [20.02, -19.92],
    ]
    disjoint_polygons = [
        [rectangle(20.0, -20.0, 20.05, -19.95)],
        [rectangle(20.26, -19.99, 20.28, -19.97)[::-1]],
    ]
    stale_props = '{"name": "Upper", "CHIRPS_SPI": {"old": 1}, "chirps_spi": null, "": [1, {"a": 2.5}], "seas2chirps": 3}'
    return [
        area(
            1, polygon(concave), FARM, FARM, None, properties=stale_props, drains_to=2
        ),
        area(
            2,
            polygon(
                rectangle(19, -21, 22, -19), rectangle(20.06, -19.99, 20.11, -19.93)
            ),
            BASIN,
            drains_to=3,
        ),
        area(
            3,
            polygon(rectangle(20.02, -19.98, 20.09, -19.96)),
            LAKE,
            BASIN,
            FARM,
            drains_to=4,
        ),
        area(
            4,
            json.dumps({"type": "MultiPolygon", "coordinates": disjoint_polygons}),
            BASIN,
            drains_to=3,
            properties="[1]",
        ),
        area(
            5,
            polygon(rectangle(20.011, -19.99, 20.012, -19.989)),
            FARM,
            properties='{"name": 5} x',
            drains_to=5,
        ),
        area(
            6,
            polygon(rectangle(20.021, -19.98, 20.024, -19.97)),
            FARM,
            LAKE,
            properties='{"name": 5}',
        ),
        area(
            7,
            polygon(rectangle(20.51, -19.99, 20.52, -19.98)),
            FARM,
            BASIN,
            drains_to=13,
        ),
        area(
            8,
            polygon(rectangle(20.76, -19.99, 20.77, -19.98)),
            FARM,
            BASIN,
            drains_to=13,
        ),
        area(9, polygon(rectangle(21.01, -19.99, 21.02, -19.98)), FARM, drains_to=404),
        area(10, polygon(rectangle(-170, -80, 170, 80)), BASIN, drains_to=6),
        area(
            11,
            polygon([[0, -9], [9, 0], [0, 0], [0, -9]]),
            BASIN,
            drains_to=6,
            properties=stale_props,
        ),
        area(
            12,
            '{"type": "Point", "coordinates": [8.722675794184317, -20]}',
            BASIN,
            properties=stale_props,
        ),
        area(
            13,
            '{"type": "Point", "coordinates": [20.03, -19.97]}',
            "asset",
            drains_to=6,
        ),
        area(14, '{"type": "Point", "coordinates": ["20", -20]}', FARM),
        area(15, '{"type": "Point", "coordinates": [20, -20, 5]}', BASIN),
        area(16, polygon(concave[:3]), "Basin", "agricultural_area "),
        area(17, json.dumps({"type": "MultiPolygon", "coordinates": [concave]}), FARM),
        area(18, polygon(concave) + "}", FARM),
        area(19, polygon([[20, -20], [21, -20], [22, -20], [20, -20]]), FARM),
        area(20, polygon(rectangle(100, 50, 101, 51)), FARM),
        area(21, '{"type": "Point", "coordinates": [20.1, -19.94]}', labels=None),
        area(-22),
    ]


def _make_cells() -> list[dict]:
    rain_centres = [
        (20.025 + 0.05 * column, -19.975 + 0.05 * row)
        for row in range(2)
        for column in range(3)
    ]
    rain_centres += [
        (20.525, -19.975),
        (20.775, -19.975),
        (21.025, -19.975),
        (20.2713, -19.9811),
    ]
    cells = [(cell_id, "rain", *centre) for cell_id, centre in enumerate(rain_centres)]
    cells += [
        (100 + column, "forecast", 20.125 + 0.25 * column, -19.875)
        for column in range(6)
    ]
    cells += [(200, "Rain", 20.025, -19.975)]
    return [dict(zip(("cell_id", "grid_name", "lon", "lat"), cell)) for cell in cells]


def _make_rain_rows(rng: Random) -> list[dict]:
    rows = []
    for cell_id, month in product([*range(10), 100, 200, 999], MONTHS):
        delay_days = rng.choice([2, 2, 2, 20, 200])
        for day in (month + timedelta(offset) for offset in range(31)):
            if cell_id == DESERT_CELL:
                precip = 3.0 if day == date(2020, 1, 5) else 0.0
            elif cell_id == STEADY_CELL:
                precip = 0.5 if month == date(2020, 1, 1) else 1.0
            elif cell_id == SEA_CELL or month == date(2019, 9, 1):
                precip = NAN
            elif rng.random() < 0.05 or (month == date(2020, 4, 1) and day.day < 20):
                continue
            else:
                precip = rng.choice(
                    [
                        None,
                        NAN,
                        INF,
                        -INF,
                        -0.5,
                        *[0.0] * 15,
                        *[rng.expovariate(0.3)] * 15,
                    ]
                )
            if day.month == month.month:
                published_at = at(f"{day + timedelta(delay_days)}T00:00")
                row = {
                    "cell_id": cell_id,
                    "tile_id": cell_id % 2,
                    "obs_date": day,
                    "published_at": published_at,
                }
                rows += [{**row, "precip": precip}] * rng.choice([1, 1, 1, 3])
    return rows


def _make_forecasts(rng: Random) -> list[dict]:
    default_steps = [-7, 1, 2, 18, 19, 20, 45, 75, 105, 135, 165, 195, 215]
    runs = {
        init: default_steps
        for init in [
            *MONTHS[:7],
            date(2019, 1, 15),
            date(2020, 1, 1),
            date(2020, 5, 20),
            MONTHS[-1],
        ]
    }
    runs |= {
        date(2019, 2, 1): [0, *default_steps],
        date(2019, 6, 1): default_steps[:5],
        date(2020, 2, 1): [0, *default_steps],
    }
    runs |= {
        date(2020, 3, 1): [0],
        date(2020, 7, 1): [2, 75, 215],
        date(2020, 12, 1): [25, 60],
    }
    rows = []
    for cell_id, (init, steps), member_no in product(
        [*range(100, 106), 0], runs.items(), range(4)
    ):
        is_unused = (
            member_no == 3
            or init == date(2018, 2, 1)
            or (cell_id == 102 and init.year < 2020 and member_no)
        )
        total = 1.7 + cell_id / 7 if 0 in steps else 0.0
        for step in sorted(steps):
            total += 0 if is_unused else rng.uniform(-1, 30)
            value = total if rng.random() < 0.96 else rng.choice([None, NAN, INF])
            if rng.random() < 0.97:
                rows.append(
                    dict(
                        cell_id=cell_id,
                        init_date=init,
                        member_no=member_no,
                        step_days=step,
                        tp=value,
                    )
                )
    return rows


def _make_scenes(rng: Random) -> list[dict]:
    timestamps = [
        "2019-12-31T23:59:59.999999",
        "2020-01-01T00:00",
        "2020-01-01T00:00",
        "2020-01-21T12:00",
    ]
    timestamps += [
        "2020-03-01T23:30",
        "2020-06-30T23:59",
        "2020-07-01T00:00",
        "2021-01-11T05:00",
        "2021-12-31T23:59",
    ]
    timestamps += ["2022-01-01T00:00", "1969-12-31T23:00", "2020-02-10T01:00"]
    valid_bboxes = [(19.9, -20.1, 20.3, -19.8)] * 6 + [
        (-180, -90, 180, 90),
        (20.09, -19.96, 60, 0),
        (-1e300, -30, 1e300, 0),
    ]
    bad_bboxes = [
        None,
        (NAN, -21, 21, -19),
        (19, -21, INF, -19),
        (21, -21, 19, -19),
        (19, None, 21, -19),
        (0, 0, 1, 1),
    ]
    rows = []
    for scene_id in range(90):
        bbox = (
            bad_bboxes[scene_id]
            if scene_id < len(bad_bboxes)
            else rng.choice(valid_bboxes)
        )
        scene = {
            "scene_id": scene_id,
            "collection_name": rng.choice(
                [S2, S2, LANDSAT, LANDSAT, RADAR, S2 + "-draft"]
            ),
            "platform": rng.choice(
                [
                    "LANDSAT_5",
                    "LANDSAT_8",
                    "LANDSAT_8",
                    "landsat_8",
                    "sentinel-2a",
                    None,
                ]
            ),
            "acquired_at": None if scene_id == 6 else at(rng.choice(timestamps)),
            "cloud_cover": rng.choice(
                [None, NAN, INF, -1, 0, 0, 10, 10, 10.5, 20, 21, 100]
            ),
            "orbit_state": rng.choice(["ascending", "descending", None]),
            "bbox": bbox and dict(zip(("xmin", "ymin", "xmax", "ymax"), bbox)),
            "published_at": at("2022-02-01T00:00") + timedelta(hours=scene_id),
        }
        rows += [scene] * rng.choice([1, 1, 2])
    return rows


def _patches(rng: Random) -> list[dict]:
    def make_pixel_values(size: int, choices: list) -> list | None:
        length = rng.choice([size * size] * 12 + [size * size + 3, size + 1, 0, None])
        return None if length is None else rng.choices(choices, k=max(length, 0))

    band_values = [None, 0, 0, -300, 300, 300, 700, 900, 2500, 32767]
    rows = []
    for aoi_id, scene_id in product([1, 4, 13, 14, 404], [*range(90), 404]):
        if rng.random() < 0.35:
            continue
        height, width, default_size = rng.choice(
            [(9, 10, 4), (9, 10, 4), (9, 10, 16), (5, 7, 3), (0, 4, 4)]
        )
        for row, column in product(
            range(-1, height // default_size + 1), range(width // default_size + 1)
        ):
            if rng.random() < (0.9 if row < 0 else 0.05):
                continue
            size = rng.choice([default_size] * 25 + [5, 1, 0, -2])
            patch = dict(
                aoi_id=aoi_id,
                scene_id=scene_id,
                patch_row=row,
                patch_col=column,
                patch_size=size,
            )
            patch |= dict(
                height=height, width=width, resolution_m=rng.choice([10] * 20 + [30])
            )
            patch |= {
                band: make_pixel_values(size, band_values)
                for band in ("green", "red", "nir")
            }
            patch["moisture"] = make_pixel_values(
                size, [None, NAN, INF, 0.0, 0.25, 0.1, 0.9]
            )
            patch["water_label"] = make_pixel_values(size, [None, 0, 1, 2])
            patch["fetched_at"] = at("2022-02-01T00:00") + timedelta(
                minutes=rng.randrange(9_000)
            )
            rows += [patch] * rng.choice([1, 1, 1, 3])
    return rows


def _make_radar_patches(scene_patches: list[dict]) -> list[dict]:
    """Build radar patches with the same edge-case layouts, mapping each red band value to a backscatter value."""
    red_to_backscatter = {
        None: None,
        0: -30.0,
        -300: -INF,
        300: -14.25,
        700: -14.0,
        900: -9.5,
        2500: -7.0,
        32767: NAN,
    }
    return [
        patch
        | {
            "backscatter": patch["red"]
            and [red_to_backscatter[red] for red in patch["red"]]
        }
        for patch in scene_patches
    ]


def _make_requests(rng: Random) -> list[dict]:
    start_dates = [
        None,
        "1980-12-15",
        "2019-01-01",
        "2020-01-02",
        "2020-01-01",
        "0001-01-01",
    ]
    end_dates = [
        None,
        "2020-01-05",
        "2020-04-19",
        "2021-01-07",
        "2021-12-31",
        "9999-12-31",
    ]
    invalid_dates = [
        "",
        "2020-1-1",
        "2020-02-30",
        " 2020-01-01",
        "2020-01-01T00:00",
        "0000-01-01",
    ]
    outputs = [
        None,
        None,
        [],
        ["forecast"],
        ["month-offset", None, "month-offset"],
        ["Back-Cast", "back-cast"],
    ]
    search_params = [
        None,
        "{}",
        "null",
        "[]",
        "{} x",
        '{"max_items": 0}',
        '{"max_items": 2}',
        '{"max_items": -1}',
    ]
    search_params += [
        '{"max_items": 2.0}',
        '{"max_items": "2", "query": 3}',
        '{"query": {"platform": {"in": []}}}',
    ]
    search_params += [
        '{"query": {"platform": {"in": "LANDSAT_8"}, "eo:cloud_cover": {"gte": 10, "lte": "20"}}}'
    ]
    search_params += [
        '{"query": {"platform": {"in": ["LANDSAT_8", null]}, "eo:cloud_cover": {"lte": 1.05e1}}}'
    ]
    return [
        {
            "run_id": run_id,
            "flow_name": rng.choice(
                ["precipitation", "ndvi"] * 5
                + ["water", "soil_moisture"] * 2
                + ["NDVI"]
            ),
            "requested_at": at("2022-02-01T00:00"),
            "aoi_id": rng.choice([1, 1, 1, 4, 4, 7, 8, 11, 13, 14, 21, 404, None]),
            "start_date": rng.choice(start_dates * 8 + invalid_dates),
            "end_date": rng.choice(end_dates * 8 + invalid_dates),
            "include_outputs": rng.choice(outputs),
            "data_collection": rng.choice([None, S2, LANDSAT, S2 + "-draft"]),
            "search_params": rng.choice(search_params),
            "constellation": rng.choice(
                [None, "sentinel-2", "landsat-5", "landsat-8", "Landsat-8"]
            ),
        }
        for run_id in range(400)
    ]


def _make_fuzzed_object(
    rng: Random, valid: dict[str, list], invalid: dict[str, list]
) -> dict:
    """Build a random object with mostly valid field values. Drawing ``...`` omits the field."""
    fields = {
        name: rng.choice(invalid[name] if rng.random() < 0.05 else valid[name])
        for name in valid
    }
    return {name: value for name, value in fields.items() if value is not ...}


def _make_deliveries(
    rng: Random, id_col: str, time_col: str, rows: list[dict]
) -> list[dict]:
    """Add sequential IDs and timestamps (with some ties) to the rows, then duplicate a few of them."""
    start = at("2022-02-28T22:00")
    records = [
        {id_col: n, time_col: start + timedelta(minutes=30 * rng.randrange(8)), **row}
        for n, row in enumerate(rows)
    ]
    return records + rng.choices(records, k=len(records) // 4)


def _make_uploads(rng: Random) -> list[dict]:
    ring = rectangle(1, 2, 3.5, 4)
    valid_coords = [
        [5, -6.5],
        [ring],
        [ring[:4], rectangle(0, 0, 9, 9)],
        [[ring], [ring]],
    ]
    invalid_coords = [
        [],
        [[]],
        [1, None],
        [1, True],
        ["1", 2],
        [1, 2, 3],
        ring,
        [ring[:3]],
        [[ring], []],
        [ring, [ring]],
    ]
    valid = {
        "type": ["Feature", ...],
        "geometry": [
            {"type": "Anything", "coordinates": coords} for coords in valid_coords
        ],
        "properties": [..., None, {}, {"name": "Pond"}, {"name": 7}],
        "id": [..., None, 1, "1", "2", "01", -22, "-1", "3:1", ""],
        "bbox": [..., None, [0, 1.5, 2, 3]],
        "labels": [..., None, [], [BASIN, BASIN]],
    }
    invalid = {
        "type": [None, "feature"],
        "geometry": [
            ...,
            None,
            {"coordinates": [1, 2]},
            *({"type": "Point", "coordinates": c} for c in invalid_coords),
        ],
        "properties": ["text", []],
        "id": [1.0, True, {}],
        "bbox": [[0, 1, 2], [0, 1, 2, "3"], [0, 1, 2, None]],
        "labels": [BASIN, [BASIN, None], [1]],
    }
    bodies = [
        None,
        "",
        "[]",
        '{"features": []}',
        '{"features": {}}',
        '{"type": null, "features": []}',
    ]
    bodies += ['{"features": []} x', '{"features": [null, 3, "x", []]}']
    bodies += [
        json.dumps(
            {"features": [_make_fuzzed_object(rng, valid, invalid) for _ in range(12)]}
        )
        for _ in range(50)
    ]
    return _make_deliveries(
        rng, "upload_id", "received_at", [{"body": body} for body in bodies]
    )


def _make_posts(rng: Random) -> list[dict]:
    valid = {
        "labels": ["ndvi", ["ndvi", "ndvi", "NDVI "], ["water/extents"], [], ""],
        "aoi_id": [1, "1", "007", -3, 2**63 - 1],
        "datetime": ["2010-01-01", "2012-02-29", "0999-12-31"],
        "keyed_values": [
            {},
            {"mean_value": "1", "water_pixels": 4},
            {"CHIRPS_SPI_actual": -1e-3, "mean_value": None},
        ],
    }
    invalid = {
        "labels": [..., None, [None], [1], {}],
        "aoi_id": [..., 1.0, "-3", " 1", "1\n", "", True, 2**63, str(2**63), "١"],
        "datetime": [
            None,
            "2011-02-29",
            "2010-1-1",
            "2010-01-01T00:00",
            20100101,
            "0000-01-01",
        ],
        "keyed_values": [..., None, [], "{}"],
    }
    bodies = [None, "", "[]", "{}", "[] x", "[null, 1, []]", "[{"]
    bodies += [
        json.dumps([_make_fuzzed_object(rng, valid, invalid) for _ in range(4)])
        for _ in range(150)
    ]
    return _make_deliveries(
        rng, "post_id", "posted_at", [{"body": body} for body in bodies]
    )


def _make_messages(rng: Random) -> list[dict]:
    payloads = [
        '{"msg": " é "}',
        '{"msg": 1}',
        "[]",
        '"text"',
        "1.5",
        "false",
        "null",
        "",
        "{} {}",
        "{",
    ]
    encoded = [
        base64.b64encode(raw).decode()
        for raw in (*map(str.encode, payloads), b'"\xff"')
    ]
    data = [*encoded, "e30", "e30=\n", "%%%%", {}, {"msg": "plain"}, [], 5, None]
    bodies = [
        None,
        " ",
        "x",
        "{} x",
        "null",
        "false",
        "0",
        "-0.0",
        "0e3",
        '""',
        "[ ]",
        "{ }",
        "true",
        '"0"',
        "[1]",
    ]
    bodies += [
        '{"Message": {}}',
        '{"message": null}',
        *(json.dumps({"message": {"data": value}}) for value in data),
    ]
    attribute_maps = [
        {"type": "model"},
        {"type": "model"},
        {"type": "Model"},
        {"type": None},
        None,
    ]
    rows = [
        {"body": body, "attributes": attributes}
        for body, attributes in product(bodies, attribute_maps)
    ]
    return _make_deliveries(rng, "message_id", "published_at", rows)


def _make_logs(rng: Random) -> list[dict]:
    tasks = ["queues/a/tasks/t1", "queues/b/tasks/t1", "bare ", "ends/", "", 7, None]
    log_events = [
        {"taskCreationLog": None},
        {"attemptResponseLog": {}, "attemptDispatchLog": 1},
    ]
    log_events += [{"attemptDispatchLog": {}}]
    log_events += [
        {"attemptResponseLog": {"status": status}} for status in ("OK", "FAILED", 200)
    ]
    log_events += [{"nested": {"taskCreationLog": {}}}]
    payloads = [None, "plain text", "[]", '{"task": "t", "taskCreationLog": {}} x']
    payloads += [
        json.dumps({"task": rng.choice(tasks), **rng.choice(log_events)})
        for _ in range(120)
    ]
    rows = [
        {
            "log_name": rng.choice(["task_operations_log"] * 9 + ["other"]),
            "payload": text,
        }
        for text in payloads
    ]
    for row in rows[::3]:
        row["logged_at"] = at("2022-02-28T23:30") + timedelta(
            seconds=1800 * rng.randrange(3), microseconds=1
        )
    return _make_deliveries(rng, "entry_id", "logged_at", rows)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every input table in random order, keyed by table name."""
    rng = Random(seed)
    tables = {
        "areas": _make_areas(),
        "grid_cells": _make_cells(),
        "rain_grid": _make_rain_rows(rng),
        "forecast_grid": _make_forecasts(rng),
        "scenes": _make_scenes(rng),
        "scene_patches": _patches(rng),
        "run_requests": _make_requests(rng),
        "area_uploads": _make_uploads(rng),
        "event_posts": _make_posts(rng),
        "push_messages": _make_messages(rng),
        "task_logs": _make_logs(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"radar_patches": _make_radar_patches(tables["scene_patches"])}

"""Test that sketch-based estimates match the exact values within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from rainshed.operators.posts import estimate_coverage


def assert_quantiles(result, groups, quantiles, rank_error):
    rows = {tuple(row.values())[:2]: row for row in result.to_pylist()}
    assert rows.keys() == groups.keys() and len(rows) == result.num_rows > 0
    for key, values in groups.items():
        values, n = sorted(values), len(values)
        assert rows[key]["n_values"] == n
        for name, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - rank_error) * n), 1)
            max_rank = min(math.ceil((quantile + rank_error) * n + 1), n)
            assert values[min_rank - 1] <= rows[key][name] <= values[max_rank - 1]


def test_wet_day_quantiles(dataset):
    groups = defaultdict(list)
    for row in (
        dataset.expected("rain_values")
        .select(["tile_id", "obs_date", "precip"])
        .to_pylist()
    ):
        if (row["precip"] or 0) >= 1:
            groups[row["tile_id"], row["obs_date"].month].append(row["precip"])
    assert_quantiles(
        dataset.actual("wet_day_quantiles"),
        groups,
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        0.005,
    )


def test_ndvi_pixel_quantiles(dataset):
    events = dataset.expected("ndvi_events").to_pylist()
    years = {
        (event["aoi_id"], event["scene_id"]): event["event_date"].year
        for event in events
    }
    groups = defaultdict(list)
    for pixel in (
        dataset.expected("pixel_readings")
        .select(["aoi_id", "scene_id", "ndvi"])
        .to_pylist()
    ):
        if pixel["ndvi"] is not None and (
            year := years.get((pixel["aoi_id"], pixel["scene_id"]))
        ):
            groups[pixel["aoi_id"], year].append(pixel["ndvi"])
    assert_quantiles(
        dataset.actual("ndvi_pixel_quantiles"),
        groups,
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        0.01,
    )


def test_event_coverage(dataset):
    groups = defaultdict(list)
    for event in dataset.expected("labelled_events").to_pylist():
        for period_name in (f"{event['event_date'].year:04d}", "all"):
            groups[event["label"], period_name].append(
                (event["aoi_id"], event["event_date"])
            )
    rows = dataset.actual("event_coverage_estimate").to_pylist()
    assert sorted((row["label"], row["period_name"]) for row in rows) == sorted(groups)
    for row in rows:
        events = groups[row["label"], row["period_name"]]
        assert row["n_events"] == len(events)
        assert row["n_areas"] == pytest.approx(
            len({aoi_id for aoi_id, _ in events}), rel=0.05, abs=2
        )
        assert row["n_area_days"] == pytest.approx(len(set(events)), rel=0.05, abs=2)


def test_event_coverage_when_cardinality_exceeds_sketch_registers(spark):
    events_df = spark.range(400_000).selectExpr(
        "'ndvi' AS label",
        "id % 100000 AS aoi_id",
        "make_date(2010 + int(id DIV 100000), 1, 1) AS event_date",
    )
    overall = estimate_coverage(events_df).where("period_name = 'all'").first()
    assert (overall.n_areas, overall.n_area_days) == pytest.approx(
        (100_000, 400_000), rel=0.05
    )

"""Test imagery job parameters, custom models and stored events."""

import json

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException

from rainshed import Period
from rainshed.jobs import products, requests, water_models
from rainshed.jobs.areas import SKIPPED_AREAS
from rainshed.operators import patches, pruning
from rainshed.operators.predictors import PatchPredictor
from rainshed.operators.scenes import LANDSAT, Search
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import append_parquet_file, listed


def split_into_patches(image, size):
    height, width = image.shape
    padded = np.pad(
        image, ((0, -height % size), (0, -width % size)), constant_values=9_999
    )
    layout = dict(
        aoi_id=1,
        scene_id=size,
        resolution_m=10,
        patch_size=size,
        height=height,
        width=width,
    )
    return [
        dict(
            patch_row=y // size,
            patch_col=x // size,
            green=list(padded[y : y + size, x : x + size].flat),
            **layout,
        )
        for y in range(0, height, size)
        for x in range(0, width, size)
    ]


@pytest.mark.parametrize("size", [1, 4, 250])
def test_mosaic_reconstructs_image_from_patches(inputs_of, size):
    image = np.arange(70).reshape(7, 10)
    mosaic_df = patches.mosaic(
        inputs_of(scene_patches=split_into_patches(image, size) * 2).read(
            "scene_patches"
        )
    )
    assert listed(mosaic_df, "y", "x", "green") == [
        (y, x, value) for (y, x), value in np.ndenumerate(image)
    ]


def test_stored_masks_from_custom_model_reconstruct_full_mask(inputs_of, store):
    image = np.random.default_rng(1).integers(0, 10, (7, 10))
    inputs = inputs_of(scene_patches=split_into_patches(image, 4))
    for _ in range(2):
        counts_df = water_models.store_water_masks(
            inputs, store, model=lambda bands: bands["green"] > 4
        )
    n_water = int((image > 4).sum())
    assert listed(counts_df) == [(1, 4, 70, n_water, n_water)]
    mask = np.zeros_like(image, dtype=bool)
    for row in store.read(water_models.WATER_MASKS).collect():
        mask[
            row.top : row.top + row.n_rows, row.left : row.left + row.n_columns
        ].flat = row.water
    assert (mask == (image > 4)).all()


def test_patch_predictor_rejects_mismatched_output_shape(odd):
    with pytest.raises(PythonException, match="gave shape"):
        PatchPredictor(lambda bands: np.ones(3))(
            patches.filter_usable_patches(odd.inputs.read("scene_patches"))
        ).collect()


def test_imagery_jobs_write_idempotently_to_shared_event_table(odd, store):
    jobs = {
        "ndvi_events": (products.run_vegetation, ("mean_value", "constellation")),
        "soil_moisture_events": (products.run_soil_moisture, ("mean_value",)),
        "water_extent_events": (products.run_water, ("water_pixels", "constellation")),
    }
    for job, _ in jobs.values():
        job(odd.inputs, store, [1])
        job(odd.inputs, store)
    stored = store.read(products.EVENTS).collect()
    expected = {
        (event["label"], event["aoi_id"], event["scene_id"]): pytest.approx(
            {key: event[key] for key in keys}
        )
        for name, (_, keys) in jobs.items()
        for event in odd.expected(name).to_pylist()
    }
    assert len(stored) == len(expected)
    assert {
        (*row.labels, row.aoi_id, row.scene_id): json.loads(row.keyed_values)
        for row in stored
    } == expected
    unusable_ids = [
        (row["aoi_id"],)
        for row in odd.expected("area_shapes").to_pylist()
        if row["kind"] == "unusable"
    ]
    assert listed(store.read(SKIPPED_AREAS).where("job = 'ndvi'"), "aoi_id") == sorted(
        unusable_ids
    )


def test_scenes_without_imagery_count_towards_max_items(odd, store):
    search = Search.from_params(
        LANDSAT, '{"query": {"eo:cloud_cover": {"lte": 20}}, "max_items": 6}'
    )
    hits = sorted(
        (hit["acquired_at"], hit["scene_id"])
        for hit in odd.expected("scene_hits")
        .filter(pc.field("cloud_cover") <= 20)
        .to_pylist()
        if (hit["aoi_id"], hit["collection_name"], hit["scene_date"].year)
        == (1, LANDSAT, 2020)
    )
    ids_with_imagery = (
        odd.expected("image_readings")
        .filter(pc.field("aoi_id") == 1)["scene_id"]
        .to_pylist()
    )
    expected = sorted(
        (scene_id,) for _, scene_id in hits[:6] if scene_id in ids_with_imagery
    )
    assert 0 < len(expected) < 6 < len(hits)
    events_df = products.run_vegetation(
        odd.inputs, store, [1], Period.years(2020, 2020), [search]
    )
    assert listed(events_df, "scene_id") == expected


def test_events_are_unchanged_when_broadcast_limit_is_exceeded(odd, store, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 0)
    assert_results_equal(
        products.run_vegetation(odd.inputs, store), odd.expected("ndvi_events")
    )


def test_water_job_accepts_constellation_filter_and_custom_predictor(odd, store):
    all_water_predictor = PatchPredictor(
        lambda bands: np.ones_like(bands["green"], dtype=bool)
    )
    events_df = products.run_water(
        odd.inputs, store, constellations=["landsat-8"], predictor=all_water_predictor
    )
    is_landsat_8 = (pc.field("platform") == "LANDSAT_8") & (
        pc.field("constellation") == "landsat"
    )
    rule_events = odd.expected("water_extent_events").filter(is_landsat_8)
    assert_results_equal(
        events_df.drop("water_pixels"), rule_events.drop("water_pixels")
    )
    assert listed(events_df.selectExpr("water_pixels = seen_pixels").distinct()) == [
        (True,)
    ]


def test_water_job_rejects_unknown_constellations(odd, store):
    with pytest.raises(ValueError, match="landsat-9"):
        products.run_water(odd.inputs, store, constellations=["landsat-9"])


def test_completed_scene_runs_are_not_rewritten(odd, inputs_of, store):
    tables = make_edge_case_tables()
    inputs = inputs_of(**{**tables, "run_requests": tables["run_requests"][::2]})
    requests.serve_scene_runs(inputs, store)
    append_parquet_file(inputs.folder, "run_requests", tables["run_requests"][1::2])
    assert_results_equal(
        requests.serve_scene_runs(inputs, store), odd.expected("requested_scene_events")
    )


def test_rejected_requests_are_quarantined_with_reasons(odd, store):
    requests.plan_runs(odd.inputs, store)
    statuses = [
        (row["run_id"], row["status"])
        for row in odd.expected("run_request_plan").to_pylist()
    ]
    assert listed(store.read(requests.REJECTED_RUNS), "run_id", "reason") == sorted(
        s for s in statuses if s[1] != "ok"
    )

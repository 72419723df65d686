"""Test the upload and campaign jobs across batches and restarts."""

import json

from rainshed.jobs import areas
from rainshed.operators.requests import plan_requests
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import append_parquet_file, area, at, listed


def test_merge_uploads_is_batch_invariant_and_idempotent(odd, inputs_of, store):
    tables = make_edge_case_tables()
    for uploads in (
        tables["area_uploads"][::2],
        tables["area_uploads"][1::2],
        tables["area_uploads"],
    ):
        result_df = areas.merge_uploads(
            inputs_of(areas=tables["areas"], area_uploads=uploads), store
        )
    assert_results_equal(result_df, odd.expected("area_upsert"))
    ids = listed(store.read(areas.AREAS), "aoi_id")
    assert len(set(ids)) == len(ids) and (None,) not in ids
    invalid_rows = [
        row
        for row in odd.expected("feature_validation").to_pylist()
        if row["reason"] != "ok"
    ]
    rejected_df = store.read(areas.REJECTED_FEATURES)
    assert rejected_df.where("reason != 'unknown_id'").count() == len(invalid_rows)
    assert {
        row.feature_id for row in rejected_df.where("reason = 'unknown_id'").collect()
    } == {"", "-1", "01", "3:1"}


def test_upsert_overwrites_fields_and_preserves_drainage_link(inputs_of, store):
    geometry = {"type": "Point", "coordinates": [1.25, -2]}
    body = json.dumps({"features": [{"id": 7, "geometry": geometry}]})
    inputs = inputs_of(
        areas=[area(7, None, "basin", properties='{"name": "Old"}', drains_to=8)],
        area_uploads=[
            {"upload_id": 1, "received_at": at("2022-02-01T00:00"), "body": body}
        ],
    )
    areas.merge_uploads(inputs, store)
    [merged] = areas.load_current_areas(inputs, store).collect()
    assert json.loads(merged.geometry) == geometry
    assert (merged.labels, merged.properties, merged.drains_to) == (None, None, 8)


def test_validate_uploads_is_idempotent_and_stores_rejected_text(odd, store):
    areas.validate_uploads(odd.inputs, store)
    assert_results_equal(
        areas.validate_uploads(odd.inputs, store), odd.expected("feature_validation")
    )
    assert ("collection", '{"features": {}}') in listed(
        store.read(areas.REJECTED_FEATURES), "reason", "rejected_text"
    )


def test_campaign_resumes_from_saved_worklist(inputs_of, store):
    inputs = inputs_of(
        areas=[area(aoi_id, None, "agricultural_area") for aoi_id in (100, 9, 20)]
    )
    worklist = listed(
        areas.plan_campaign(inputs, store, skip=1),
        "list_position",
        "run_name",
        "to_run",
    )
    assert worklist == [(1, "9", False), (2, "20", True), (3, "100", True)]

    append_parquet_file(inputs.folder, "areas", [area(1, None, "agricultural_area")])
    assert areas.plan_campaign(inputs, store, skip=2).count() == 3
    requests_df = store.read(areas.CAMPAIGN_REQUESTS)
    assert requests_df.dtypes == inputs.read("run_requests").dtypes
    assert listed(
        plan_requests(requests_df, inputs.read("areas")), "aoi_id", "status"
    ) == [(100, "ok")]

"""Test that post and log ingestion is idempotent and independent of batching."""

import json

import pytest

from rainshed.jobs import intake
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import at, listed

NOON = at("2022-02-01T12:00")


@pytest.mark.parametrize(
    ("name", "source", "job"),
    [
        ("event_batch_load", "event_posts", intake.load_posts),
        ("event_store_upsert", "event_posts", intake.merge_posts),
        ("task_log_actions", "task_logs", intake.read_task_log),
    ],
)
def test_incremental_loads_and_replays_produce_same_table(
    odd, inputs_of, store, name, source, job
):
    rows = make_edge_case_tables()[source]
    job(inputs_of(**{source: rows[::2]}), store)
    for batch in (rows[1::2], rows):
        assert_results_equal(
            job(inputs_of(**{source: batch}), store), odd.expected(name)
        )


def test_keyed_values_are_preserved_and_rejected_posts_are_quarantined_once(
    inputs_of, store
):
    values = {"FORECAST_SPI": {"1": -0.25}, "note": None, "tags": ["é", 2]}
    event = {
        "labels": "ndvi",
        "aoi_id": "4",
        "datetime": "2010-01-01",
        "keyed_values": values,
    }
    bodies = [json.dumps([event]), json.dumps([event, event | {"aoi_id": None}])]
    inputs = inputs_of(
        event_posts=[
            dict(post_id=n, posted_at=NOON, body=body) for n, body in enumerate(bodies)
        ]
    )
    intake.load_posts(inputs, store)
    intake.merge_posts(inputs, store)
    [posted], [current] = (
        store.read(table).collect()
        for table in (intake.POSTED_EVENTS, intake.CURRENT_EVENTS)
    )
    assert (
        posted.labels == ["ndvi"]
        and json.loads(posted.keyed_values)
        == json.loads(current.keyed_values)
        == values
    )
    assert listed(store.read(intake.REJECTED_POSTS), "body", "reason") == [
        (bodies[1], "aoi_id")
    ]


def test_read_task_log_accepts_custom_log_name_and_preserves_unparsed_payloads(
    inputs_of, store
):
    entries = [
        ("it's mine", "plain text"),
        ("it's mine", '{"task": "a/b"}'),
        ("task_operations_log", "{}"),
    ]
    rows = [
        dict(entry_id=n, log_name=log, logged_at=NOON, payload=text)
        for n, (log, text) in enumerate(entries)
    ]
    assert (
        intake.read_task_log(inputs_of(task_logs=rows), store, "it's mine").count() == 2
    )
    unparsed_entries = listed(
        store.read(intake.UNPARSED_LOG_ENTRIES), "action", "payload"
    )
    assert unparsed_entries == [
        ("invalid", "plain text"),
        ("unknown", '{"task": "a/b"}'),
    ]
    assert listed(
        intake.read_task_log(inputs_of(task_logs=rows), store), "entry_id"
    ) == [(2,)]

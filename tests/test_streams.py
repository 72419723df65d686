"""Streaming results match batch results regardless of arrival order, micro-batch boundaries, restarts and replays."""

import json
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rainshed import Inputs
from rainshed.jobs import baselines, upkeep
from rainshed.jobs.intake import REJECTED_POSTS
from rainshed.operators.delivery import RetryPolicy, in_maintenance
from rainshed.sources.files import HadoopFileSystem
from rainshed.streaming import area_state, imagery, messages, rain, tasks
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import append_parquet_file, at, listed

STREAMS = {
    "message_intake_stream": (
        "push_messages",
        messages.start_intake,
        messages.routed_messages,
    ),
    "stream_message_retries": (
        "push_messages",
        partial(messages.start_redelivery, downtime=in_maintenance, event_time=True),
        lambda store: store.read(messages.DELIVERY_ATTEMPTS),
    ),
    "stream_message_rates": (
        "push_messages",
        messages.start_rates,
        messages.hourly_rates,
    ),
    "stream_latest_area_state": (
        "event_posts",
        area_state.start_area_state,
        area_state.area_state,
    ),
    "stream_task_attempts": ("task_logs", tasks.start_attempts, tasks.attempts_so_far),
    "stream_scene_triggers": (
        "scenes",
        imagery.start_triggers,
        lambda store: store.read(imagery.SCENE_TRIGGERS),
    ),
    "stream_patch_assembly": (
        "scene_patches",
        imagery.start_assembly,
        imagery.assembled_images,
    ),
    "stream_observed_spi": ("rain_grid", rain.start_scores, rain.live_scores),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd, inputs_of, store, monkeypatch, name
):
    source, start_stream, read_result = STREAMS[name]
    tables = make_edge_case_tables()
    rows = tables[source]
    inputs = inputs_of(**{**tables, source: rows[::3]})
    if source == "rain_grid":
        baselines.refresh_baselines(odd.inputs, store)
    original_create_text = HadoopFileSystem.create_text

    def run_until_failure(after_commit):
        def failing_create_text(fs, path, text):
            if after_commit:
                original_create_text(fs, path, text)
            raise OSError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(HadoopFileSystem, "create_text", failing_create_text)
            start_stream(inputs, store).awaitTermination()

    run_until_failure(after_commit=True)
    append_parquet_file(inputs.folder, source, rows[1::3])
    run_until_failure(after_commit=False)
    append_parquet_file(inputs.folder, source, rows[2::3])
    query = start_stream(Inputs(spark, inputs.folder, files_per_batch=1), store)
    query.awaitTermination()

    assert list(store.manifest()["batches"].values()) == [2]
    assert_results_equal(read_result(store), odd.expected(name))
    assert not query.lastProgress.stateOperators

    for table in upkeep.COMPACTION_FUNCTIONS.keys() & store.tables().keys():
        manifests = [
            json.loads(path.read_text())
            for path in sorted(Path(store.root, "_manifests").glob("*.json"))
        ]
        committed_folders = {
            folder
            for manifest in manifests
            for folder in manifest["tables"].get(table, {}).get("folders", [])
        }
        assert committed_folders == set(manifests[-1]["tables"][table]["folders"])
        upkeep.compact_table(store, table)
        assert_results_equal(read_result(store), odd.expected(name))


def test_messages_get_up_to_five_attempts_without_failing_the_stream(
    inputs_of, store, tmp_path
):
    bodies = [
        json.dumps({"message": {"data": {"fails": n_failures}}})
        for n_failures in (0, 4, 99)
    ] + ["made-up junk"]
    common_fields = {
        "published_at": at("2022-02-01T00:00"),
        "attributes": {"type": "model"},
    }
    inputs = inputs_of(
        push_messages=[
            {"message_id": i, "body": body, **common_fields}
            for i, body in enumerate(bodies)
        ]
        * 2
    )

    def handler(payload):
        n_failures = json.loads(payload)["fails"]
        with Path(tmp_path, f"calls-{n_failures}").open("a") as call_log:
            call_log.write("x")
            if call_log.tell() <= n_failures:
                raise TimeoutError("busy")

    messages.start_redelivery(
        inputs, store, handler=handler, retries=RetryPolicy(min_delay=0)
    ).awaitTermination()
    assert listed(store.read(messages.ACCEPTED), "payload", "attempts") == [
        ('{"fails":0}', 1),
        ('{"fails":4}', 5),
    ]
    assert listed(
        store.read(messages.DEAD_LETTERS),
        "message_id",
        "body",
        "reason",
        "attempts",
        "error",
    ) == [
        (2, bodies[2], "handler", 5, "TimeoutError('busy')"),
        (3, bodies[3], "unparseable", 5, None),
    ]
    assert [
        len(Path(tmp_path, f"calls-{n_failures}").read_text())
        for n_failures in (0, 4, 99)
    ] == [1, 5, 5]

    for _ in range(2):
        assert listed(
            messages.replay_dead_letters(store, handler=len), "message_id"
        ) == [(3,)]
        assert listed(store.read(messages.ACCEPTED), "message_id") == [(0,), (1,), (2,)]


def test_retry_policy_uses_capped_exponential_backoff():
    assert RetryPolicy(attempts=8).offsets() == [0, 10, 30, 70, 150, 310, 610, 910]


def test_transient_outage_does_not_dead_letter_or_block_messages(inputs_of, store):
    def make_message(message_id):
        body = json.dumps({"message": {"data": {}}})
        return dict(
            message_id=message_id,
            body=body,
            published_at=at("2022-02-01"),
            attributes={"type": "model"},
        )

    def failing_handler(payload):
        raise ConnectionError("made-up outage")

    inputs = inputs_of(push_messages=[make_message(1)])
    messages.start_redelivery(
        inputs, store, handler=failing_handler, retries=RetryPolicy(5, 3600, 3600)
    ).awaitTermination()
    append_parquet_file(
        inputs.folder, "push_messages", [make_message(1), make_message(2)]
    )
    messages.start_redelivery(
        inputs, store, handler=failing_handler, retries=RetryPolicy(min_delay=1)
    ).awaitTermination()
    time.sleep(1)
    messages.start_intake(inputs, store, handler=len).awaitTermination()
    attempts = listed(
        store.read(messages.DELIVERY_ATTEMPTS), "message_id", "attempt_no", "route"
    )
    assert attempts == [(1, 1, "retry"), (2, 1, "retry"), (2, 2, "accepted")]
    assert listed(store.read(messages.WAITING), "message_id", "attempt_no") == [(1, 2)]
    assert store.read(messages.DEAD_LETTERS).isEmpty()


def test_rejected_posts_are_quarantined_by_the_stream(odd, store):
    area_state.start_area_state(odd.inputs, store).awaitTermination()
    post_errors = [
        (post["post_id"], post["first_fault"])
        for post in odd.expected("event_batch_load").to_pylist()
    ]
    assert listed(store.read(REJECTED_POSTS), "post_id", "reason") == sorted(
        post for post in post_errors if post[1]
    )

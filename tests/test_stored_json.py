"""JSON is stored losslessly, and valid JSON is never flagged as malformed or dropped. Test data is synthetic."""

import json

from rainshed.jobs import areas, baselines, intake
from rainshed.operators import messages, posts, requests, shapes, tasks, uploads
from tests.odd_world import FARM
from tests.rows import area, at, listed

NOON = at("2022-02-01T12:00")
EDGE_CASE_JSON = (
    r'{"one": 1.0, "huge": 1e400, "long": 123456789012345678901234567890123456789012345, "half": "\ud83d",'
    r' "nested": [-0.0, {"é\"": "1 \\\" \\u0001 \u0003 é"}, true, null, 1E-2], "": ""}'
)
OVERSIZED_JSON_TEXTS = [
    '{"long": "' + "x" * 20_000_001 + '"}',
    '{"' + "k" * 50_001 + '": 1}',
    '{"digits": ' + "1" * 1_001 + "}",
    '{"deep": ' + "[" * 1_001 + "]" * 1_001 + "}",
]


def as_written(text):
    return json.loads(text, parse_int=str.encode, parse_float=str.encode)


def make_post_body(values_json):
    return (
        '[{"labels": "ndvi", "aoi_id": 4, "datetime": "2010-01-01", "keyed_values": '
        + values_json
        + "}]"
    )


def test_baseline_run_preserves_other_properties(inputs_of, store):
    area_rows = [
        area(aoi_id, None, FARM, properties=text)
        for aoi_id, text in enumerate([EDGE_CASE_JSON, *OVERSIZED_JSON_TEXTS[1:]])
    ]
    baselines.store_rain_normals(inputs_of(areas=area_rows), store)
    edge_case, *oversized = (
        text for _, text in listed(store.read(areas.AREAS), "aoi_id", "properties")
    )
    assert (
        as_written(edge_case) == as_written(EDGE_CASE_JSON)
        and oversized == OVERSIZED_JSON_TEXTS[1:]
    )


def test_posts_uploads_and_messages_preserve_json_values(inputs_of, store):
    feature = (
        '{"geometry": {"type": "Point", "coordinates": [1.0, 2.50]}, "properties": '
        + EDGE_CASE_JSON
        + "}"
    )
    inputs = inputs_of(
        event_posts=[
            dict(post_id=1, posted_at=NOON, body=make_post_body(EDGE_CASE_JSON))
        ],
        area_uploads=[
            dict(upload_id=1, received_at=NOON, body='{"features": [' + feature + "]}")
        ],
        push_messages=[
            dict(message_id=1, body='{"message": {"data": ' + EDGE_CASE_JSON + "}}")
        ],
    )
    intake.load_posts(inputs, store)
    upload_row = uploads.check_uploads(inputs.read("area_uploads")).first()
    payload = messages.decode(inputs.read("push_messages")).first().payload
    for text in (
        store.read(intake.POSTED_EVENTS).first().keyed_values,
        upload_row.properties,
        payload,
    ):
        assert as_written(text) == as_written(EDGE_CASE_JSON)
    assert "[1.0,2.50]" in upload_row.geometry


def test_json_exceeding_parser_limits_is_rejected_as_oversized(inputs_of):
    texts = [*OVERSIZED_JSON_TEXTS, '{"cut": "' + "[1" * 2_000]
    rows = [
        dict.fromkeys(("post_id", "upload_id", "message_id", "entry_id"), i)
        for i in range(len(texts))
    ]
    rows = [
        row | {"body": text, "payload": text, "log_name": tasks.QUEUE_LOG}
        for row, text in zip(rows, texts)
    ]
    inputs = inputs_of(
        **dict.fromkeys(
            ("event_posts", "area_uploads", "push_messages", "task_logs"), rows
        ),
        areas=[dict(aoi_id=i, geometry=text) for i, text in enumerate(texts)],
        run_requests=[
            dict(run_id=i, aoi_id=0, flow_name="ndvi", search_params=text)
            for i, text in enumerate(texts)
        ],
    )
    results_by_malformed_reason = {
        "body": listed(
            posts.validate_posts(inputs.read("event_posts")), "post_id", "first_fault"
        ),
        "collection": listed(
            uploads.check_uploads(inputs.read("area_uploads")), "upload_id", "reason"
        ),
        "unparseable": listed(
            messages.decode(inputs.read("push_messages")), "message_id", "reason"
        ),
        "invalid": listed(
            tasks.parse_log_entries(inputs.read("task_logs")), "entry_id", "action"
        ),
        "unusable": listed(shapes.parse_shapes(inputs.read("areas")), "aoi_id", "kind"),
        "search": listed(
            requests.plan_requests(inputs.read("run_requests"), inputs.read("areas")),
            "run_id",
            "status",
        ),
    }
    for malformed_reason, reasons in results_by_malformed_reason.items():
        assert reasons == list(
            enumerate(["oversized"] * len(OVERSIZED_JSON_TEXTS) + [malformed_reason])
        )

"""Test the water job with networks loaded from ONNX checkpoints."""

import numpy as np
import pytest

from rainshed.jobs import water_models
from rainshed.models import onnx_network
from rainshed.operators.predictors import PatchPredictor, PixelRule
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import at
from tests.test_models import compute_error_rate, split

pytest.importorskip("onnxruntime")

FLOAT = 1


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def message(*fields):
    """Encode a protobuf message from (field number, value) pairs, where each value is an integer or bytes."""
    return b"".join(
        (
            encode_varint(8 * tag) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * tag + 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def make_single_conv_checkpoint(weights):
    """Build an ONNX checkpoint that scores each class as a weighted sum of a pixel's green, red and NIR bands."""
    shape = [(1, size) for size in (len(weights), 3, 1, 1)]
    kernel = message(
        *shape, (2, FLOAT), (8, b"kernel"), (9, np.float32(weights).tobytes())
    )
    node = message((1, b"bands"), (1, b"kernel"), (2, b"scores"), (4, b"Conv"))
    bands, scores = (
        message((1, name), (2, message((1, message((1, FLOAT))))))
        for name in (b"bands", b"scores")
    )
    graph = message((1, node), (2, b"water"), (5, kernel), (11, bands), (12, scores))
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.mark.parametrize(
    "weights", [[[0, 0, 1], [1, 0, 0]], [[1, 0, -1]]], ids=["two classes", "one logit"]
)
def test_network_comparing_green_and_nir_matches_default_events(
    odd, store, tmp_path, weights
):
    path = tmp_path / "water.onnx"
    path.write_bytes(make_single_conv_checkpoint(weights))
    events_df = water_models.run_segmentation(odd.inputs, store, checkpoint=str(path))
    assert_results_equal(events_df, odd.expected("water_extent_events"))


def test_uses_latest_loadable_checkpoint(odd, inputs_of, store):
    files = [
        make_single_conv_checkpoint([[-1, 0, 1]]),
        make_single_conv_checkpoint([[1, 0, -1]]),
        make_single_conv_checkpoint([[1, 1, 1]])[:40],
    ]
    rows = [
        dict(checkpoint_id=n, saved_at=at(f"2022-01-1{n}"), model_file=file)
        for n, file in enumerate(files)
    ]
    inputs = inputs_of(**make_edge_case_tables(), water_checkpoints=rows)
    assert_results_equal(
        water_models.run_checkpoint(inputs, store), odd.expected("water_extent_events")
    )
    with pytest.raises(LookupError, match="can be loaded"):
        water_models.run_checkpoint(inputs, store, checkpoint_id=2)


def test_sample_checkpoint_outperforms_rule_on_manual_labels(sample):
    network, (_, holdout_df) = onnx_network.OnnxNetwork.newest(
        sample.inputs.read("water_checkpoints")
    ), split(sample.inputs)
    assert compute_error_rate(PatchPredictor(network), holdout_df) < compute_error_rate(
        PixelRule(), holdout_df
    )
    events = sample.actual("water_segmentation_events")
    assert_results_equal(
        events.drop("water_pixels"),
        sample.expected("water_extent_events").drop("water_pixels"),
    )


def test_load_rejects_oversized_checkpoint(spark, tmp_path, monkeypatch):
    path = tmp_path / "water.onnx"
    path.write_bytes(make_single_conv_checkpoint([[1, 0, -1]]))
    monkeypatch.setattr(onnx_network, "MAX_CHECKPOINT_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10 bytes"):
        onnx_network.OnnxNetwork.load(spark, str(path))

"""Inference with a pretrained segmentation network exported to ONNX."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.spectra import BANDS, REFLECTANCE_SCALE
from rainshed.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Checkpoints are sent to every executor, so their size is validated before loading.
MAX_CHECKPOINT_BYTES = 512 * 2**20


@dataclass(frozen=True)
class OnnxNetwork:
    """Patch segmentation model. Requires onnxruntime on the executors.

    The input is a float tensor of shape (patches, 3, size, size): the green, red and NIR bands divided by ``scale``
    (0 to 1 reflectance by default), with missing values set to 0. The output is a score tensor of shape
    (patches, classes, size, size). A pixel is classified as water if ``water_class`` has the highest score or,
    for single-class models, if its logit is positive.
    """

    checkpoint: bytes = field(repr=False)
    water_class: int = 1
    scale: float = REFLECTANCE_SCALE

    @classmethod
    def load(cls, spark: SparkSession, path: str, water_class: int = 1) -> OnnxNetwork:
        """Load a checkpoint file from any file system that Spark can access."""
        files = spark.read.format("binaryFile").load(path)
        n_files, n_bytes = files.selectExpr("count(*)", "sum(length)").first()
        if n_files != 1 or n_bytes > MAX_CHECKPOINT_BYTES:
            raise ValueError(
                f"{path} must be one file of at most {MAX_CHECKPOINT_BYTES} bytes."
            )
        return cls(bytes(files.first().content), water_class)

    @classmethod
    def newest(cls, checkpoints: DataFrame) -> OnnxNetwork:
        """Load the latest valid checkpoint from a table, fetching one at a time. These models expect unscaled bands."""
        sorted_checkpoints = checkpoints.orderBy(
            F.desc("saved_at"), F.desc("epoch_no"), F.desc("checkpoint_id")
        )
        candidates = sorted_checkpoints.select(
            "checkpoint_id", F.length("model_file").alias("n_bytes")
        )
        for n_skipped in count():
            if not (candidate := candidates.offset(n_skipped).first()):
                raise LookupError(f"None of the {n_skipped} checkpoints can be loaded.")
            if candidate.n_bytes > MAX_CHECKPOINT_BYTES:
                raise ValueError(
                    f"Checkpoint {candidate.checkpoint_id} has more than {MAX_CHECKPOINT_BYTES} bytes."
                )
            model_bytes = bytes(
                checkpoints.where(F.col("checkpoint_id") == candidate.checkpoint_id)
                .first()
                .model_file
            )
            if not (load_error := cls(model_bytes)._fault()):
                return cls(model_bytes, scale=1)
            logging.getLogger(__name__).warning(
                "Passing over checkpoint %d: %s", candidate.checkpoint_id, load_error
            )

    def _fault(self) -> Exception | None:
        from onnxruntime.capi import onnxruntime_pybind11_state as errors

        try:
            self._session.get_inputs()
        except (
            errors.InvalidProtobuf,
            errors.InvalidGraph,
            errors.InvalidArgument,
            errors.Fail,
        ) as load_error:
            return load_error
        return None

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.checkpoint, options, providers=["CPUExecutionProvider"]
        )

    def __call__(self, bands: Mapping[str, np.ndarray]) -> np.ndarray:
        images = np.nan_to_num(
            np.stack([bands[name] for name in BANDS], axis=1) / np.float32(self.scale)
        )
        scores = self._session.run(None, {self._session.get_inputs()[0].name: images})[
            0
        ]
        return (
            scores[:, 0] > 0
            if scores.shape[1] == 1
            else scores.argmax(axis=1) == self.water_class
        )

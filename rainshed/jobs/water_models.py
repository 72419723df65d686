"""Train, store and apply the water predictors."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.jobs.areas import AreaSelection
from rainshed.jobs.products import run_water
from rainshed.models.onnx_network import OnnxNetwork
from rainshed.models.segmentation import SegmentationNetwork, train_network
from rainshed.models.water_classifier import (
    TRAINING_CUTOFF,
    WaterClassifier,
    classify_pixels,
    split_patches,
    train_classifier,
)
from rainshed.operators.imagery import WATER_PERIOD
from rainshed.operators.patches import filter_usable_patches
from rainshed.operators.predictors import (
    PatchModel,
    PatchPredictor,
    cropped_masks,
    majority_filter,
    mask_totals,
)
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table

WATER_MASKS = Table("water_masks", key=("aoi_id", "scene_id"))
WATER_CLASSIFIER = Table("water_classifier", file_format="text")
WATER_NETWORK = Table("water_network", file_format="text")


def _save_model(
    store: Store, table: Table, model: WaterClassifier | SegmentationNetwork
) -> None:
    model_df = store.spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(model))).alias("value")
    )
    with store.transaction() as txn:
        txn.overwrite(table, model_df)


def load_classifier(store: Store) -> WaterClassifier:
    """Load the stored pixel classifier. Its ``predictor()`` can be passed to the water job."""
    return WaterClassifier(**json.loads(store.read(WATER_CLASSIFIER).first().value))


def load_network(store: Store) -> SegmentationNetwork:
    """Load the stored network checkpoint. Wrap it in a ``PatchPredictor`` to use it in the water job."""
    return SegmentationNetwork(**json.loads(store.read(WATER_NETWORK).first().value))


def _patches(inputs: Inputs) -> DataFrame:
    return filter_usable_patches(inputs.read("scene_patches"))


def store_water_masks(
    inputs: Inputs, store: Store, model: PatchModel = majority_filter
) -> DataFrame:
    """Apply a patch model to all imagery and store the cropped masks; return each image's counts."""
    with store.transaction() as txn:
        txn.upsert(
            WATER_MASKS, cropped_masks(_patches(inputs), model), scope=_patches(inputs)
        )
    return mask_totals(store.read(WATER_MASKS))


def learn_water_classifier(
    inputs: Inputs, store: Store, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the pixel classifier on labels before the cutoff and store it; return predictions for later pixels."""
    train_patches, holdout_patches = split_patches(
        _patches(inputs), inputs.read("scenes"), cutoff
    )
    _save_model(store, WATER_CLASSIFIER, train_classifier(train_patches))
    return classify_pixels(holdout_patches, load_classifier(store))


def _get_or_train_network(
    inputs: Inputs, store: Store, cutoff: date
) -> SegmentationNetwork:
    if not store.has(WATER_NETWORK):
        train_patches, _ = split_patches(
            _patches(inputs), inputs.read("scenes"), cutoff
        )
        _save_model(store, WATER_NETWORK, train_network(train_patches))
    return load_network(store)


def run_segmentation(
    inputs: Inputs,
    store: Store,
    period: Period = WATER_PERIOD,
    cutoff: date = TRAINING_CUTOFF,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the water job with a segmentation network; store and return the events.

    Uses the ONNX file at ``checkpoint`` if given, otherwise the stored network. If none is stored yet,
    one is first trained on the labels before the cutoff.
    """
    network = (
        OnnxNetwork.load(inputs.spark, checkpoint)
        if checkpoint
        else _get_or_train_network(inputs, store, cutoff)
    )
    return run_water(inputs, store, period=period, predictor=PatchPredictor(network))


def run_checkpoint(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = WATER_PERIOD,
    checkpoint_id: int | None = None,
) -> DataFrame:
    """Run the water job with a network from the checkpoints table, by default the latest; return the events."""
    checkpoints = inputs.read("water_checkpoints")
    if checkpoint_id is not None:
        checkpoints = checkpoints.where(F.col("checkpoint_id") == checkpoint_id)
    return run_water(
        inputs,
        store,
        area_ids,
        period,
        predictor=PatchPredictor(OnnxNetwork.newest(checkpoints)),
    )

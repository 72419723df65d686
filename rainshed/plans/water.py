"""Queries on surface water."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import products, water_models
from rainshed.operators import water
from rainshed.operators.imagery import AreaImagery
from rainshed.operators.water_bodies import find_water_bodies
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store
from rainshed.streaming import imagery as live_imagery


def _load_water_imagery(spark: SparkSession, folder: str) -> AreaImagery:
    return AreaImagery.for_water(Inputs(spark, folder))


def water_extent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count water pixels in each area's bounding box per optical scene."""
    return products.run_water(Inputs(spark, folder), Store.scratch(spark))


def water_segmentation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count water pixels using the segmentation network's latest loadable checkpoint."""
    return water_models.run_checkpoint(Inputs(spark, folder), Store.scratch(spark))


def patch_model_water_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect water per image with a neighbourhood model and report pixels that differ from the threshold test."""
    return water_models.store_water_masks(Inputs(spark, folder), Store.scratch(spark))


def water_pixel_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a water classifier and score every pixel acquired from July 2020 onward."""
    return water_models.learn_water_classifier(
        Inputs(spark, folder), Store.scratch(spark)
    )


def water_extent_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend direction and annual rate of change of each area's water extent."""
    return water.compute_trends(_load_water_imagery(spark, folder).water_events())


def water_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of water occurrence for each pixel of an area."""
    return water.occurrence(_load_water_imagery(spark, folder))


def water_change(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pixels that flooded or dried out between an area's consecutive scenes."""
    imagery = _load_water_imagery(spark, folder)
    return water.detect_changes(imagery.images, water.image_blocks(imagery))


def water_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the distinct water bodies (connected components) in each image."""
    return find_water_bodies(water.image_blocks(_load_water_imagery(spark, folder)))


def stream_patch_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all patches and return each image's completeness and water pixel count."""
    store = Store.scratch(spark)
    live_imagery.start_assembly(Inputs(spark, folder), store).awaitTermination()
    return live_imagery.assembled_images(store)

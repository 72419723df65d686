"""Streaming jobs for newly catalogued scenes and fetched image patches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainshed.functions.columns import any_of, is_true
from rainshed.functions.dates import utc_date, utc_month
from rainshed.functions.numbers import coalesce_zero
from rainshed.jobs.areas import load_current_areas
from rainshed.operators import scenes
from rainshed.operators.areas import FARMLAND, WATERBODY, has_label
from rainshed.operators.patches import (
    IMAGE_KEY,
    PATCH_KEY,
    crop_padding,
    filter_full_resolution,
    with_extent,
)
from rainshed.operators.shapes import parse_shapes
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction
from rainshed.streaming.sink import start_stream

SCENE_TRIGGERS = Table("scene_triggers")
IMAGE_PROGRESS = Table("image_progress")
# Duplicates share the original's timestamp, so deduplication reads only one partition and needs no streaming state.
SEEN_SCENES = Table("seen_scenes", key=("scene_id",), partition_by=("published_month",))
SEEN_PATCHES = Table(
    "seen_patches", key=tuple(PATCH_KEY), partition_by=("fetched_day",)
)

# Each flow runs for areas with the given label, on scenes that match any of its searches.
TRIGGERS = {
    "ndvi": (FARMLAND, scenes.VEGETATION_SEARCHES),
    "soil_moisture": (FARMLAND, (scenes.RADAR_SEARCH,)),
    "water": (WATERBODY, tuple(scenes.WATER_SEARCHES.values())),
}


def start_triggers(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Enqueue one run per matching area and flow for each new scene."""
    has_trigger_label = any_of(has_label(label) for label, _ in TRIGGERS.values())
    boxes = scenes.area_boxes(
        parse_shapes(load_current_areas(inputs, store).where(has_trigger_label)),
        "labels",
    )
    flows = [
        F.when(has_label(label) & scenes.matches_any_search(searches), flow)
        for flow, (label, searches) in TRIGGERS.items()
    ]

    def enqueue_runs(change: Transaction, batch: DataFrame) -> None:
        batch_scenes = scenes.catalogue(batch).withColumn(
            "published_month", utc_month(F.col("published_at"))
        )
        new_scenes = change.stage(change.unseen(SEEN_SCENES, batch_scenes))
        change.append(SEEN_SCENES, new_scenes.select("scene_id", "published_month"))
        matches = scenes.find_scenes(boxes, new_scenes)
        flow_name = F.explode(F.array_compact(F.array(*flows))).alias("flow_name")
        change.append(
            SCENE_TRIGGERS,
            matches.select(*IMAGE_KEY, flow_name, "scene_date", "published_at"),
        )

    return start_stream(
        "scene_triggers", inputs.stream("scenes"), store, enqueue_runs, every
    )


def fold_progress(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per image, preserving the progress columns."""
    return parts.groupBy(*IMAGE_KEY).agg(
        F.sum("n_patches").alias("n_patches"),
        F.max("n_expected").alias("n_expected"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("n_water").alias("n_water"),
    )


def _record_patches(change: Transaction, batch: DataFrame) -> None:
    new_patches = change.stage(
        change.unseen(SEEN_PATCHES, change.stage(batch.distinct()))
    )
    change.append(SEEN_PATCHES, new_patches.select(*PATCH_KEY, "fetched_day"))
    change.append(
        IMAGE_PROGRESS, fold_progress(new_patches.withColumn("n_patches", F.lit(1)))
    )


def start_assembly(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count each image's patches as they arrive, and expose its water pixel count once it is complete.

    Patches are reduced to counts before any shuffle. Each batch appends only its partial aggregates per image.
    """
    patches = filter_full_resolution(inputs.stream("scene_patches")).where(
        "patch_size > 0 AND height > 0 AND width > 0"
    )
    is_water = F.zip_with(
        crop_padding("green"),
        crop_padding("nir"),
        lambda green, nir: is_true(green > nir),
    )
    n_patch_rows, n_patch_cols = (
        F.ceil(F.col(dim) / F.col("patch_size")) for dim in ("height", "width")
    )
    patch_stats = with_extent(patches).select(
        *PATCH_KEY,
        F.col("fetched_at").alias("last_fetched_at"),
        utc_date(F.col("fetched_at")).alias("fetched_day"),
        (n_patch_rows * n_patch_cols).alias("n_expected"),
        coalesce_zero(F.array_size(F.array_remove(is_water, False))).alias("n_water"),
    )
    return start_stream("patch_assembly", patch_stats, store, _record_patches, every)


def assembled_images(store: Store) -> DataFrame:
    """Return the current assembly status of every image, including incomplete ones."""
    is_complete = F.col("n_patches") >= F.col("n_expected")
    water_pixels = F.when(is_complete, F.col("n_water")).alias("water_pixels")
    status_columns = (
        "n_patches",
        "n_expected",
        is_complete.alias("is_complete"),
        "last_fetched_at",
        water_pixels,
    )
    return fold_progress(store.read(IMAGE_PROGRESS)).select(*IMAGE_KEY, *status_columns)

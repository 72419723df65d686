"""Pluggable predictors that classify pixels as water.

A predictor takes usable patches and returns their ``pixels`` with a boolean ``is_water`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import is_true
from rainshed.functions.spectra import BANDS, green_over_nir
from rainshed.operators.patches import IMAGE_KEY, PATCH_KEY, deduplicate_patches, pixels
from rainshed.session import register_pickle_by_value

register_pickle_by_value(__name__)

Predictor = Callable[[DataFrame], DataFrame]
# Maps bands, each of shape (patches, size, size) with NaN where missing, to masks of that shape.
PatchModel = Callable[[Mapping[str, np.ndarray]], np.ndarray]

# Approximate batch size in pixels per model call, which bounds a task's memory usage.
PIXELS_PER_CALL = 500_000
_MASK_FIELDS = {
    "water": "array<boolean>",
    "water_pixels": "bigint",
    "changed_pixels": "bigint",
}


@dataclass(frozen=True, eq=False)
class PixelRule:
    """A predictor that evaluates a condition on each pixel's green, red and nir bands. Defaults to green > nir."""

    condition: Column | None = None

    def __call__(self, patches: DataFrame) -> DataFrame:
        is_water = (
            green_over_nir() if self.condition is None else is_true(self.condition)
        )
        return pixels(patches).withColumn("is_water", is_water)


def is_model(predictor: Predictor) -> bool:
    """Return True for any predictor except the default rule, which is cheap and safe to run on any patch."""
    return not (isinstance(predictor, PixelRule) and predictor.condition is None)


def neighbourhoods(images: np.ndarray, border: str = "constant") -> list[np.ndarray]:
    """Return nine shifted views of an image stack, one per offset in a pixel's 3x3 neighbourhood."""
    size = images.shape[-1]
    padded = np.pad(images, ((0, 0), (1, 1), (1, 1)), mode=border)
    return [
        padded[:, dy : dy + size, dx : dx + size] for dy in range(3) for dx in range(3)
    ]


def majority_filter(bands: Mapping[str, np.ndarray]) -> np.ndarray:
    """Classify a pixel as water if green > nir in more than half of its neighbourhood within the patch."""
    votes = np.where(bands["green"] > bands["nir"], np.int8(1), np.int8(-1))
    return sum(neighbourhoods(votes)) > 0


def stack_patches(band_lists: pa.Array, size: int) -> np.ndarray:
    """Stack same-size patches into a float array of shape (patches, size, size), filling missing values with NaN."""
    lengths = pc.list_value_length(band_lists).fill_null(0).to_numpy()
    values = band_lists.flatten().cast(pa.float32()).to_numpy(zero_copy_only=False)
    stack = np.full(
        (len(band_lists), max(size * size, lengths.max())), np.nan, dtype=np.float32
    )
    stack[np.arange(stack.shape[1]) < lengths[:, None]] = values
    return stack[:, : size * size].reshape(-1, size, size)


def _predict_stack(
    model: PatchModel, patches: pa.StructArray, size: int
) -> pa.StructArray:
    """Run the model on same-size patches, then crop the masks and count water and changed pixels."""
    bands = {name: stack_patches(patches.field(name), size) for name in BANDS}
    baseline_masks = bands["green"] > bands["nir"]
    masks = np.asarray(model(bands), dtype=bool)
    if masks.shape != baseline_masks.shape:
        raise ValueError(
            f"The patch model gave shape {masks.shape} for {baseline_masks.shape}."
        )
    n_rows, n_columns = (
        patches.field(name).to_numpy()[:, None, None]
        for name in ("n_rows", "n_columns")
    )
    in_bounds = (np.arange(size)[:, None] < n_rows) & (np.arange(size) < n_columns)
    offsets = np.concatenate([[0], np.cumsum(n_rows * n_columns)]).astype(np.int32)
    counts = [
        (flags & in_bounds).sum(axis=(1, 2))
        for flags in (masks, masks != baseline_masks)
    ]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, masks[in_bounds]), *counts],
        list(_MASK_FIELDS),
    )


def _predict_batch(model: PatchModel, patches: pa.StructArray) -> pa.StructArray:
    sizes = patches.field("patch_size").to_numpy()
    predictions = []
    for size in np.unique(sizes).tolist():
        row_indices = np.flatnonzero(sizes == size)
        chunk_size = max(1, PIXELS_PER_CALL // size**2)
        for chunk in np.split(
            row_indices, range(chunk_size, len(row_indices), chunk_size)
        ):
            predictions.append(_predict_stack(model, patches.take(chunk), size))
    return pa.concat_arrays(predictions).take(
        np.argsort(np.argsort(sizes, kind="stable"))
    )


@dataclass(frozen=True)
class PatchPredictor:
    """A predictor that runs a NumPy model on whole patches, padding included, in Arrow batches."""

    model: PatchModel = majority_filter

    def with_mask(self, patches: DataFrame) -> DataFrame:
        """Add each patch's cropped mask as ``water`` and its water pixel count as ``water_pixels``.

        ``changed_pixels`` counts the pixels where the model disagrees with the default green > nir rule.
        """
        model = self.model

        @F.arrow_udf(
            ", ".join(f"{name} {data_type}" for name, data_type in _MASK_FIELDS.items())
        )
        def predict(batch: pa.Array) -> pa.Array:
            return _predict_batch(model, batch)

        # Mark the UDF nondeterministic so Catalyst does not rerun the model for filters inferred from the mask.
        mask = predict.asNondeterministic()(
            F.struct("patch_size", "n_rows", "n_columns", *BANDS)
        )
        return patches.withColumn("mask", mask).select(*patches.columns, "mask.*")

    def __call__(self, patches: DataFrame) -> DataFrame:
        return (
            pixels(self.with_mask(patches))
            .withColumn("is_water", F.get("water", "pixel_no"))
            .drop(*_MASK_FIELDS)
        )


def cropped_masks(patches: DataFrame, model: PatchModel = majority_filter) -> DataFrame:
    """Return each patch's cropped mask, pixel counts and bounds within the image.

    Deduplication runs after inference, so only masks are shuffled.
    """
    bounds_exprs = [
        "patch_row * patch_size AS top",
        "patch_col * patch_size AS left",
        "n_rows",
        "n_columns",
    ]
    return deduplicate_patches(
        PatchPredictor(model)
        .with_mask(patches)
        .selectExpr(*PATCH_KEY, *bounds_exprs, *_MASK_FIELDS)
    )


def mask_totals(masks: DataFrame) -> DataFrame:
    """Sum the pixel counts of cropped masks per image."""
    return masks.groupBy(*IMAGE_KEY).agg(
        F.sum(F.col("n_rows") * F.col("n_columns")).alias("n_pixels"),
        F.sum("water_pixels").alias("water_pixels"),
        F.sum("changed_pixels").alias("changed_pixels"),
    )

"""Explode square image patches into pixels and aggregate per-image totals.

Patches account for nearly all of the imagery's data volume, so these operators unpack them in the task
that reads them and shuffle only the derived results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.numbers import finite
from rainshed.functions.spectra import BANDS
from rainshed.operators.pruning import KeyFilter

FULL_RESOLUTION_M = 10
IMAGE_KEY = ["aoi_id", "scene_id"]
PATCH_KEY = [*IMAGE_KEY, "patch_row", "patch_col"]
# Patches that share this key cover the same pixels of an area across scenes.
FRAME_KEY = ["aoi_id", "patch_size", "patch_row", "patch_col", "n_rows", "n_columns"]


def filter_full_resolution(scene_patches: DataFrame) -> DataFrame:
    """Return full-resolution patches, excluding previews."""
    return scene_patches.where(F.col("resolution_m") == FULL_RESOLUTION_M)


def with_extent(patches: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``n_columns``, the patch dimensions clipped to the image bounds."""
    patch_size = F.col("patch_size")

    def clipped_length(index_column: str, length_column: str) -> Column:
        remaining = F.least(
            F.col(length_column) - F.col(index_column).cast("bigint") * patch_size,
            patch_size,
        )
        return (
            F.when((F.col(index_column) >= 0) & (remaining > 0), remaining)
            .otherwise(0)
            .cast("int")
        )

    return patches.withColumns(
        {
            "n_rows": clipped_length("patch_row", "height"),
            "n_columns": clipped_length("patch_col", "width"),
        }
    )


def filter_usable_patches(scene_patches: DataFrame) -> DataFrame:
    """Return full-resolution patches with their extent, excluding padding-only patches. Does not deduplicate."""
    return with_extent(filter_full_resolution(scene_patches)).where(
        "n_rows > 0 AND n_columns > 0"
    )


def filter_by_images(patches: DataFrame, images: DataFrame, exactly: bool) -> DataFrame:
    """Filter patches to the given images. The image count selects the join strategy; matches are always kept.

    Set ``exactly`` for any model input. Otherwise, if the image keys are too many to broadcast but their scene IDs
    are not, other patches from those scenes may also be returned, which avoids shuffling band data.
    """
    image_filter = KeyFilter(images.select(*IMAGE_KEY))
    if (
        not (exactly or image_filter.are_few)
        and (scene_filter := KeyFilter(images.select("scene_id").distinct())).are_few
    ):
        return scene_filter.narrow(image_filter.narrow(patches))
    return image_filter.select(patches, "patch_row", "patch_col")


def deduplicate_patches(patches: DataFrame) -> DataFrame:
    """Drop duplicate patches. This shuffles any band arrays used downstream, so image totals skip this step.

    Spark still removes duplicates map-side, and unlike ``dropDuplicates`` this never unpacks an array.
    Patches that are already partitioned by the frame key are not shuffled again.
    """
    patch_window = Window.partitionBy(
        "scene_id", *(column for column in FRAME_KEY if column in patches.columns)
    )
    row_number = F.row_number().over(patch_window.orderBy("n_rows"))
    return (
        patches.withColumn("copy_no", row_number).where("copy_no = 1").drop("copy_no")
    )


def crop_padding(array_column: str) -> Column:
    """Remove the padding from a patch's row-major pixel array."""

    def slice_row(_: Column, row_index: Column) -> Column:
        return F.slice(
            array_column, row_index * F.col("patch_size") + 1, F.col("n_columns")
        )

    return F.flatten(F.transform(F.array_repeat(F.lit(0), F.col("n_rows")), slice_row))


def pixels(patches: DataFrame) -> DataFrame:
    """Explode patches into one row per in-bounds pixel, with its array ``position``, ``y``, ``x`` and values.

    No rows are generated for padding, so a small field in a large patch costs only its own pixels.
    ``pixel_no`` is their zero-based index; ``line_no`` and ``column_no`` are coordinates within the patch.
    """
    patch_size = F.col("patch_size")
    line_no = F.col("line_no")
    column_no = F.col("column_no")
    pixel_values = {band: F.get(band, "position").cast("int") for band in BANDS}
    pixel_values["moisture"] = finite(F.get("moisture", "position").cast("double"))
    coordinates = {
        "y": F.col("patch_row") * patch_size + line_no,
        "x": F.col("patch_col") * patch_size + column_no,
    }
    return (
        patches.withColumn(
            "pixel_no",
            F.explode(F.sequence(F.lit(0), F.col("n_rows") * F.col("n_columns") - 1)),
        )
        .selectExpr(
            "*",
            "int(pixel_no DIV n_columns) AS line_no",
            "pixel_no % n_columns AS column_no",
        )
        .withColumns({"position": line_no * patch_size + column_no, **coordinates})
        .withColumns(
            {
                name: value
                for name, value in pixel_values.items()
                if name in patches.columns
            }
        )
    )


def mosaic(scene_patches: DataFrame) -> DataFrame:
    """Reassemble and crop every image, returning one row per pixel."""
    return pixels(deduplicate_patches(filter_usable_patches(scene_patches))).select(
        *PATCH_KEY, "y", "x", *BANDS, "moisture"
    )


def aggregate_image_totals(
    pixel_rows: DataFrame, counts: Mapping[str, Column], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute conditional pixel counts and pixel value sums per image, counting duplicate patches once.

    Duplicates are identical, so each patch's totals are divided by the number of occurrences of its first pixel.
    """
    n_copies = F.count_if(F.col("position") == 0)
    patch_totals = pixel_rows.groupBy(*PATCH_KEY).agg(
        *(
            (F.count_if(condition) / n_copies).cast("bigint").alias(name)
            for name, condition in counts.items()
        ),
        *((F.sum(value) / n_copies).alias(name) for name, value in sums.items()),
    )
    return patch_totals.groupBy(*IMAGE_KEY).agg(
        *(F.sum(name).alias(name) for name in (*counts, *sums))
    )

"""Surface water trends, per-pixel occurrence and change detection between scenes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.numbers import MIN_PAIRS, bit_mask, has_bit, sum_or_zero
from rainshed.functions.spectra import has_water_bands
from rainshed.operators.imagery import AreaImagery, Product
from rainshed.operators.numbering import with_group_row_number
from rainshed.operators.patches import IMAGE_KEY, PATCH_KEY
from rainshed.operators.predictors import PixelRule, Predictor
from rainshed.operators.skew import rebalance_by_key
from rainshed.session import materialize

# An 8x8 pixel block is bit-packed into one bigint in row-major order.
BLOCK_SIDE = 8
BLOCK_KEY = ["block_y", "block_x"]
# Minimum valid pixel count for an image to be included in a trend, as a percentage of its series' maximum.
MIN_SEEN_PERCENT = 90
DAYS_PER_YEAR = 365.25


def compute_trends(
    events: DataFrame, min_coverage_percent: int = MIN_SEEN_PERCENT
) -> DataFrame:
    """Compute water fraction statistics and the annual linear trend per area and constellation.

    Empty or low-coverage images would bias the result, so they are only counted in ``n_left_out``.
    """
    events = materialize(events)
    series_key = ["aoi_id", "constellation"]
    n_valid = F.col("seen_pixels")
    max_coverage = events.groupBy(*series_key).agg(F.max(n_valid).alias("most_seen"))
    has_coverage = (n_valid > 0) & (
        n_valid * 100 >= F.col("most_seen") * min_coverage_percent
    )
    fraction = F.when(has_coverage, F.try_divide("water_pixels", n_valid))
    day = F.when(has_coverage, F.col("event_date"))
    n_scenes = F.count(fraction)
    first_date = F.min(day)
    last_date = F.max(day)
    slope = F.regr_slope(fraction, F.unix_date(day) / DAYS_PER_YEAR)
    return (
        events.join(max_coverage, series_key)
        .groupBy(*series_key)
        .agg(
            n_scenes.alias("n_scenes"),
            F.count_if(~has_coverage).alias("n_left_out"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            F.avg(fraction).alias("mean_share"),
            F.min(fraction).alias("min_share"),
            F.max(fraction).alias("max_share"),
            F.when((n_scenes >= MIN_PAIRS) & (first_date < last_date), slope).alias(
                "share_per_year"
            ),
        )
    )


def mask_blocks(
    patches: DataFrame,
    predictor: Predictor = PixelRule(),
    per: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Pack the ``seen`` and ``water`` masks of each image or patch into bitmasks per image block.

    Bitwise OR is idempotent, so patches do not need to be deduplicated.
    """
    y, x = F.col("y"), F.col("x")
    pixel_bit = bit_mask(y % BLOCK_SIDE * BLOCK_SIDE + x % BLOCK_SIDE)
    return (
        predictor(patches)
        .where(has_water_bands())
        .groupBy(
            *per,
            F.floor(y / BLOCK_SIDE).alias("block_y"),
            F.floor(x / BLOCK_SIDE).alias("block_x"),
        )
        .agg(
            F.bit_or(pixel_bit).alias("seen"),
            F.bit_or(F.when(F.col("is_water"), pixel_bit).otherwise(0)).alias("water"),
        )
    )


def image_blocks(
    imagery: AreaImagery,
    predictor: Predictor = PixelRule(),
    per: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Build the selected images' mask blocks in the scan stage, so only two bits per pixel are shuffled."""
    return mask_blocks(imagery.scanned_patches(predictor), predictor, per).join(
        imagery.images.select(*IMAGE_KEY), IMAGE_KEY
    )


def occurrence(imagery: AreaImagery, predictor: Predictor = PixelRule()) -> DataFrame:
    """Compute the observation count, water count and water frequency per area and pixel."""
    bit_index = F.col("place")
    y = F.col("block_y") * BLOCK_SIDE + F.floor(bit_index / BLOCK_SIDE)
    x = F.col("block_x") * BLOCK_SIDE + bit_index % BLOCK_SIDE
    return (
        rebalance_by_key(
            image_blocks(imagery, predictor, per=PATCH_KEY), "aoi_id", *BLOCK_KEY
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIDE**2 - 1))))
        .where(has_bit(F.col("seen"), bit_index))
        .groupBy("aoi_id", y.cast("int").alias("y"), x.cast("int").alias("x"))
        .agg(
            F.count("*").alias("n_seen"),
            F.count_if(has_bit(F.col("water"), bit_index)).alias("n_water"),
        )
        .withColumn("occurrence", F.col("n_water") / F.col("n_seen"))
    )


def _with_previous_scene(images: DataFrame) -> DataFrame:
    """Pair each image with the previous_scene_id for its area and constellation, and the gap_days between them."""
    series_key = ["aoi_id", "constellation"]
    images = materialize(
        images.withColumn("constellation", Product.water().constellation)
    )
    passes = with_group_row_number(
        images, series_key, "event_date", ["acquired_at", "scene_id"], "pass_no"
    )
    previous = passes.selectExpr(
        *series_key,
        "pass_no + 1 AS pass_no",
        "scene_id AS previous_scene_id",
        "event_date AS since",
    )
    gap_days = F.datediff("event_date", "since").alias("gap_days")
    return passes.join(previous, [*series_key, "pass_no"]).select(
        *IMAGE_KEY, "previous_scene_id", gap_days
    )


def detect_changes(images: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the water pixels gained and lost since the area's previous scene from the same constellation.

    Only pixels valid in both scenes are compared, 64 per bitwise operation. Empty scenes are skipped.
    """
    blocks = materialize(blocks)
    scene_pairs = _with_previous_scene(
        images.join(blocks.select(*IMAGE_KEY).distinct(), IMAGE_KEY)
    )
    previous = blocks.withColumnsRenamed(
        {"scene_id": "previous_scene_id", "seen": "was_seen", "water": "was_water"}
    )
    overlap_mask = F.col("seen").bitwiseAND(F.col("was_seen"))
    change_mask = overlap_mask.bitwiseAND(F.col("water").bitwiseXOR(F.col("was_water")))

    def count_pixels(mask: Column) -> Column:
        return sum_or_zero(F.bit_count(mask))

    return (
        blocks.join(scene_pairs, IMAGE_KEY)
        .join(previous, ["aoi_id", "previous_scene_id", *BLOCK_KEY], "left")
        .groupBy(*scene_pairs.columns)
        .agg(
            count_pixels(overlap_mask).alias("compared_pixels"),
            count_pixels(change_mask.bitwiseAND(F.col("water"))).alias("gained_pixels"),
            count_pixels(change_mask.bitwiseAND(F.col("was_water"))).alias(
                "lost_pixels"
            ),
        )
    )

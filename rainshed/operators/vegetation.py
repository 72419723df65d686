"""NDVI time series, composites, zonal statistics and rainfall correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import add_columns_without_inlining
from rainshed.functions.geometry import (
    Box,
    crossings,
    filter_edges_by_longitude,
    is_inside,
)
from rainshed.functions.numbers import correlation, leave_one_out_mean, weighted_mean
from rainshed.functions.spectra import vegetation_index
from rainshed.operators.imagery import Product
from rainshed.operators.patches import (
    IMAGE_KEY,
    deduplicate_patches,
    aggregate_image_totals,
    pixels,
)
from rainshed.operators.shapes import with_edges
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize

# Days of the month in the resampled series, and the longest gap to interpolate across.
SERIES_DAYS = (1, 11, 21)
MAX_GAP_DAYS = 90
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Patches with the same layout key have the same footprint in every scene.
_LAYOUT_KEY = ["aoi_id", "height", "width", "patch_size", "patch_row", "patch_col"]
# Patches with the same strip key span the same pixel columns.
_STRIP_KEY = ["aoi_id", "width", "patch_size", "patch_col", "n_columns"]


def _mean_over_pixels() -> Column:
    return weighted_mean(F.col("mean_value"), F.col("n_pixels"))


def monthly_ndvi(events: DataFrame) -> DataFrame:
    """Compute the pixel-weighted mean NDVI per area and month, excluding scenes with no valid pixels."""
    return (
        events.where("n_pixels > 0")
        .groupBy("aoi_id", F.trunc("event_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_scenes"), _mean_over_pixels().alias("ndvi"))
    )


def with_anomaly(monthly: DataFrame) -> DataFrame:
    """Add the NDVI anomaly relative to the area's mean for the same calendar month in other years."""
    month_window = Window.partitionBy("aoi_id", F.month("month_start"))
    ndvi = F.col("ndvi")
    baseline = {
        "n_other_years": F.count("*").over(month_window) - 1,
        "usual_ndvi": leave_one_out_mean(ndvi, month_window),
    }
    return monthly.withColumns(baseline).withColumn(
        "anomaly", ndvi - F.col("usual_ndvi")
    )


def fill_gaps(events: DataFrame) -> DataFrame:
    """Resample each area to a ten-day series, linearly interpolating gaps of up to ``MAX_GAP_DAYS``."""
    date_window = Window.partitionBy("aoi_id").orderBy("event_date")
    value = F.col("value")
    gap = F.col("gap")
    elapsed = F.col("elapsed")
    deltas_to_next = {
        "gap": F.datediff(F.lead("event_date").over(date_window), "event_date"),
        "change": F.lead(value).over(date_window) - value,
    }
    return (
        events.where("n_pixels > 0")
        .groupBy("aoi_id", "event_date")
        .agg(_mean_over_pixels().alias("value"))
        .withColumns(deltas_to_next)
        .withColumn(
            "elapsed",
            F.explode(
                F.sequence(F.lit(0), F.when(gap <= MAX_GAP_DAYS, gap - 1).otherwise(0))
            ),
        )
        .select(
            "aoi_id",
            F.date_add("event_date", elapsed).alias("series_date"),
            F.when(elapsed > 0, value + F.col("change") * elapsed / gap)
            .otherwise(value)
            .alias("ndvi"),
            F.when(elapsed > 0, gap).otherwise(0).alias("gap_days"),
        )
        .where(F.day("series_date").isin(*SERIES_DAYS))
    )


def rain_correlation(
    monthly: DataFrame, monthly_rain: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Correlate monthly NDVI with earlier rainfall, per area and lag in months."""
    rain = monthly_rain.where("n_days > 0").selectExpr(
        "aoi_id", "month_start AS rain_month", "tp"
    )
    return (
        monthly.withColumn("lag_months", F.explode(F.lit(list(lags))))
        .withColumn("rain_month", F.add_months("month_start", -F.col("lag_months")))
        .join(rain, ["aoi_id", "rain_month"])
        .groupBy("aoi_id", "lag_months")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(F.col("ndvi"), F.col("tp")).alias("correlation"),
        )
    )


def _pixel_ndvi(patches: DataFrame) -> DataFrame:
    patches_with_year = patches.withColumn("event_year", F.year("event_date"))
    return (
        pixels(patches_with_year)
        .withColumn("ndvi", vegetation_index())
        .where("ndvi IS NOT NULL")
    )


def peak_composite(patches: DataFrame) -> DataFrame:
    """Return the maximum NDVI per area, year and pixel, and the earliest scene with that value.

    When patches are partitioned by frame, each pixel's scenes are aggregated within one task.
    """
    peak = F.min(F.struct(-F.col("ndvi"), "event_date", "scene_id"))
    return (
        _pixel_ndvi(deduplicate_patches(patches))
        .groupBy("aoi_id", "event_year", "y", "x")
        .agg(
            F.count("*").alias("n_values"),
            F.max("ndvi").alias("peak_ndvi"),
            peak["scene_id"].alias("scene_id"),
            peak["event_date"].alias("peak_date"),
        )
    )


def pixel_quantiles(patches: DataFrame) -> DataFrame:
    """Compute approximate quantiles of pixel NDVI per area and year, using sketches merged across tasks."""
    quantiles = F.percentile_approx("ndvi", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _pixel_ndvi(deduplicate_patches(patches))
        .groupBy("aoi_id", "event_year")
        .agg(
            F.count("*").alias("n_values"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def _pixel_centres(
    patch_index_col: str,
    n_pixels_col: str,
    start: Column,
    end: Column,
    image_size_col: str,
) -> Column:
    """Return a patch's pixel centre coordinates along an image axis spanning ``start`` to ``end`` degrees."""
    offset = F.col(patch_index_col) * F.col("patch_size")
    pixel_indices = F.sequence(offset, offset + F.col(n_pixels_col) - 1)
    return F.transform(
        pixel_indices,
        lambda index: start + (index + 0.5) * (end - start) / F.col(image_size_col),
    )


def _outline_masks(patches: DataFrame, shapes: DataFrame) -> DataFrame:
    """Rasterize each polygon to one mask per patch layout, shared by all scenes of the area.

    Uses ray casting: edge crossings are computed once per pixel column, and each pixel counts those north of it.
    """
    box = Box.of("box")
    layouts = patches.select(*_STRIP_KEY, "height", "patch_row", "n_rows").distinct()
    strips = add_columns_without_inlining(
        with_edges(
            layouts.select(*_STRIP_KEY)
            .distinct()
            .join(shapes.where("kind = 'polygon'"), "aoi_id")
        ),
        lons=_pixel_centres("patch_col", "n_columns", box.xmin, box.xmax, "width"),
        nearby=filter_edges_by_longitude(
            F.col("edges"), F.element_at("lons", 1), F.element_at("lons", -1)
        ),
    )
    column_crossings = F.transform("lons", lambda lon: crossings(F.col("nearby"), lon))
    lats = _pixel_centres("patch_row", "n_rows", box.ymax, box.ymin, "height")
    mask_rows = F.transform(
        lats,
        lambda lat: F.transform(
            "crossings", lambda ray_crossings: is_inside(ray_crossings, lat)
        ),
    )
    layout_crossings = layouts.join(
        strips.select(*_STRIP_KEY, "box", column_crossings.alias("crossings")),
        _STRIP_KEY,
    )
    return repartition_by_key(layout_crossings, *_LAYOUT_KEY).select(
        *_LAYOUT_KEY, F.flatten(mask_rows).alias("inside")
    )


def within_shape(images: DataFrame, patches: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute each image's mean NDVI inside the area's polygon and over its full bounding box."""
    box_product = Product.vegetation()
    masked_ndvi = F.when(F.get("inside", "pixel_no"), vegetation_index())
    totals = aggregate_image_totals(
        pixels(patches.join(materialize(_outline_masks(patches, shapes)), _LAYOUT_KEY)),
        counts={**box_product.counts, "n_inside": masked_ndvi.isNotNull()},
        sums={**box_product.sums, "inside_sum": masked_ndvi},
    )
    return images.join(totals, IMAGE_KEY).select(
        *IMAGE_KEY,
        "event_date",
        "n_inside",
        F.try_divide("inside_sum", "n_inside").alias("shape_mean"),
        box_product.amount.alias("box_mean"),
    )

"""Combine all products into a monthly panel per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.numbers import weighted_mean


def build_monthly_panel(
    observed: DataFrame,
    ndvi: DataFrame,
    moisture: DataFrame,
    water: DataFrame | None = None,
) -> DataFrame:
    """Return one row per area and month in any product, using a union and one aggregation to avoid three outer joins."""
    scene_columns = [
        "aoi_id",
        "scene_id",
        F.trunc("event_date", "month").alias("month_start"),
    ]
    products = [
        ndvi.select(*scene_columns, "n_pixels", F.col("mean_value").alias("ndvi")),
        moisture.select(
            *scene_columns, "n_pixels", F.col("mean_value").alias("soil_moisture")
        ),
    ]
    if water is not None:
        products.append(water.select(*scene_columns, "water_pixels"))
    combined = observed.select(
        "aoi_id",
        "month_start",
        "tp",
        "spi",
        F.lit(None).cast("bigint").alias("water_pixels"),
    )
    for events in products:
        combined = combined.unionByName(events, allowMissingColumns=True)
    return combined.groupBy("aoi_id", "month_start").agg(
        F.max("tp").alias("tp"),
        F.max("spi").alias("spi"),
        weighted_mean(F.col("ndvi"), F.col("n_pixels")).alias("ndvi"),
        weighted_mean(F.col("soil_moisture"), F.col("n_pixels")).alias("soil_moisture"),
        F.max("water_pixels").alias("water_pixels"),
        F.count_distinct("scene_id").alias("n_scenes"),
    )

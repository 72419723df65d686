"""Drought impact on farmland: stress stages per field and exposure per basin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import first_matching_name
from rainshed.functions.numbers import (
    round_for_comparison,
    leave_one_out_mean,
    weighted_mean,
)
from rainshed.functions.scores import in_drought
from rainshed.operators.areas import FARMLAND, assign_basins, has_label


def classify_stress_stages(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign a stress stage to each farmland month in drought, using the monthly product panel.

    Anomalies are relative to the field's mean for the same calendar month in other years. The stage is
    'alert' if the NDVI anomaly is negative, or else 'warning' if the soil moisture anomaly is negative.
    It is 'unknown' if both anomalies are null, and 'watch' otherwise.
    """
    month_window = Window.partitionBy("aoi_id", F.month("month_start"))
    soil_anomaly, ndvi_anomaly = (
        value - leave_one_out_mean(value, month_window)
        for value in (F.col("soil_moisture"), F.col("ndvi"))
    )
    stage_conditions = {
        "alert": round_for_comparison(F.col("ndvi_anomaly")) < 0,
        "warning": round_for_comparison(F.col("soil_anomaly")) < 0,
    }
    stage_conditions["unknown"] = F.coalesce("ndvi_anomaly", "soil_anomaly").isNull()
    return (
        panel.join(areas.where(has_label(FARMLAND)), "aoi_id", "semi")
        .select(
            "aoi_id",
            "month_start",
            "spi",
            soil_anomaly.alias("soil_anomaly"),
            ndvi_anomaly.alias("ndvi_anomaly"),
        )
        .where(in_drought(F.col("spi")))
        .withColumn("stage", first_matching_name(stage_conditions, otherwise="watch"))
    )


def basin_exposure(observed: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute scored and dry field counts, surface share in drought and area-weighted SPI per basin and month.

    Each field is assigned only to its smallest enclosing basin.
    """
    fields = assign_basins(shapes, "labels", "surface").where(
        has_label(FARMLAND) & F.isnotnull("basin_id")
    )
    spi, surface = F.col("spi"), F.col("surface")
    return (
        observed.where("status = 'ok'")
        .join(fields, "aoi_id")
        .groupBy("basin_id", "month_start")
        .agg(
            F.count("*").alias("n_fields"),
            F.count_if(in_drought(spi)).alias("n_dry_fields"),
            weighted_mean(in_drought(spi).cast("double"), surface).alias(
                "dry_surface_share"
            ),
            weighted_mean(spi, surface).alias("mean_spi"),
        )
    )

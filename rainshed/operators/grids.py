"""Cleaning and data quality metrics for the raw rain and forecast grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.numbers import bit_mask, finite
from rainshed.functions.scores import WET_DAY_MM
from rainshed.operators.rain import DAY_PACKING, cell_stretches

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def deduplicate_rain(rain_grid: DataFrame) -> DataFrame:
    """Deduplicate the grid into packed rows, recording each day's earliest publication time and source row count."""
    first_published = DAY_PACKING.by_slot(F.min, F.col("published_at"))
    return cell_stretches(
        rain_grid,
        "tile_id",
        published=first_published,
        copies=DAY_PACKING.by_slot(F.count, F.lit(1)),
    )


def clean_rain(packed_rain: DataFrame) -> DataFrame:
    """Unpack ``deduplicate_rain`` output into one row per cell and day, with null for non-finite rainfall."""
    return DAY_PACKING.unpack(packed_rain, "precip").select(
        "cell_id",
        "tile_id",
        F.date_add("month_start", F.col("days_before") + F.col("slot")).alias(
            "obs_date"
        ),
        "precip",
        F.get("published", "slot").alias("published_at"),
        F.get("copies", "slot").alias("n_copies"),
        "month_start",
    )


def rain_quality(cleaned_grid: DataFrame) -> DataFrame:
    """Compute completeness metrics and rainfall statistics per tile and month from the cleaned grid.

    Pre-aggregating by cell and tracking days in a bitmask avoids skew from large tiles.
    """
    cell_stats = cleaned_grid.groupBy("tile_id", "month_start", "cell_id").agg(
        F.count("*").alias("n_rows"),
        F.count("precip").alias("n_values"),
        F.sum("n_copies").alias("n_copies"),
        F.bit_or(bit_mask(F.day("obs_date"))).alias("days"),
        F.sum("precip").alias("rain"),
        F.max("precip").alias("peak"),
    )
    n_rows = F.sum("n_rows")
    n_values = F.sum("n_values")
    return cell_stats.groupBy("tile_id", "month_start").agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_cells"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("n_days"),
        (n_rows - n_values).alias("n_missing"),
        (F.sum("n_copies") - n_rows).alias("n_repeats"),
        F.try_divide(F.sum("rain"), n_values).alias("mean_precip"),
        F.max("peak").alias("max_precip"),
    )


def clean_forecasts(forecast_grid: DataFrame) -> DataFrame:
    """Replace non-finite totals in the forecast grid with null."""
    return forecast_grid.withColumn("tp", finite(F.col("tp")))


def forecast_quality(cleaned_grid: DataFrame) -> DataFrame:
    """Count cells, members, steps, absent rows, null values and all-zero series per forecast run."""
    series_stats = cleaned_grid.groupBy("init_date", "cell_id", "member_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("tp")).alias("n_missing"),
        F.bool_and(F.col("tp").eqNullSafe(0.0)).alias("all_zero"),
    )
    run_stats = series_stats.groupBy("init_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("cell_id").alias("n_cells"),
        F.count_distinct("member_no").alias("n_members"),
        F.sum("n_missing").alias("n_missing"),
        F.count_if("all_zero").alias("n_zero_series"),
    )
    step_stats = cleaned_grid.groupBy("init_date").agg(
        F.count_distinct("step_days").alias("n_steps"),
        F.max("step_days").alias("last_step"),
    )
    return run_stats.join(step_stats, "init_date").selectExpr(
        "init_date",
        "n_rows",
        "n_cells",
        "n_members",
        "n_steps",
        "last_step",
        "n_cells * n_members * n_steps - n_rows AS n_absent",
        "n_missing",
        "n_zero_series",
    )


def wet_day_quantiles(rain_grid: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 wet-day rainfall per tile and calendar month using mergeable quantile sketches."""
    wet_days = rain_grid.where(F.col("precip") >= WET_DAY_MM)
    # Packing is the cheapest way to deduplicate rows.
    packed_rain = cell_stretches(wet_days, "tile_id")
    quantiles = F.percentile_approx("rain", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        packed_rain.select("tile_id", F.month("month_start").alias("month_no"), "daily")
        .withColumn("rain", F.explode("daily"))
        .where("rain IS NOT NULL")
        .groupBy("tile_id", "month_no")
        .agg(
            F.count("*").alias("n_values"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )

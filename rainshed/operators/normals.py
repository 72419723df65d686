"""Climatological normals of observed and forecast rainfall per area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.functions.numbers import snap_to_zero

RAIN_BASELINE = Period.years(1981, 2019)
FORECAST_BASELINE = Period.years(1993, 2019)
_MONTH_KEY = ["aoi_id", "month_no"]
_LEAD_KEY = ["aoi_id", "init_month", "month_rank"]


def rain_normals(
    monthly_rain: DataFrame, baseline: Period = RAIN_BASELINE
) -> DataFrame:
    """Compute baseline rainfall statistics per area and calendar month. Each group has one total per year."""
    return (
        monthly_rain.where(baseline.meets_month("month_start"))
        .repartition("aoi_id")
        .groupBy("aoi_id", F.month("month_start").alias("month_no"))
        .agg(
            F.count("*").alias("n_years"),
            F.avg("tp").alias("tp_mean"),
            snap_to_zero(F.stddev_samp("tp")).alias("tp_std"),
            F.median("tp").alias("tp_median"),
            F.max("tp").alias("tp_max"),
            F.min("tp").alias("tp_min"),
        )
    )


def forecast_normals(
    forecast_months: DataFrame, baseline: Period = FORECAST_BASELINE
) -> DataFrame:
    """Compute baseline statistics of forecast totals per area, calendar month of initialization and month rank."""
    return (
        forecast_months.where(baseline.holds("init_date"))
        .repartition("aoi_id")
        .groupBy("aoi_id", F.month("init_date").alias("init_month"), "month_rank")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("tp").alias("tp_mean"),
            snap_to_zero(F.stddev_samp("tp")).alias("tp_std"),
            F.min("tp").alias("tp_min"),
            F.max("tp").alias("tp_max"),
        )
    )


def with_rain_normals(
    df: DataFrame, normals: DataFrame, date_col: str = "month_start"
) -> DataFrame:
    """Left join tp_mean and tp_std on area and the calendar month of ``date_col``; null without baseline data."""
    keyed = df.withColumn("month_no", F.month(date_col))
    return keyed.join(
        normals.select(*_MONTH_KEY, "tp_mean", "tp_std"), _MONTH_KEY, "left"
    ).drop("month_no")


def with_forecast_normals(forecast_months: DataFrame, normals: DataFrame) -> DataFrame:
    """Left join tp_mean and tp_std on area, initialization month and month rank; null without baseline data."""
    keyed = forecast_months.withColumn("init_month", F.month("init_date"))
    return keyed.join(
        normals.select(*_LEAD_KEY, "tp_mean", "tp_std"), _LEAD_KEY, "left"
    ).drop("init_month")


def with_inline_normals(
    df: DataFrame, window: WindowSpec, in_baseline: Column
) -> DataFrame:
    """Add tp_mean and tp_std over the baseline rows in ``window``, avoiding a join to a normals table.

    The window is partitioned by location and calendar month, so each partition has about one row per year.
    """
    baseline_tp = F.when(in_baseline, F.col("tp"))
    with_normals = df.withColumns(
        {
            "tp_mean": F.avg(baseline_tp).over(window),
            "tp_std": F.stddev_samp(baseline_tp).over(window),
        }
    )
    return with_normals.withColumn("tp_std", snap_to_zero(F.col("tp_std")))


def with_inline_forecast_normals(
    forecast_months: DataFrame, baseline: Period = FORECAST_BASELINE
) -> DataFrame:
    """Add tp_mean and tp_std like ``with_forecast_normals``, computing them from the input's baseline runs."""
    lead_window = Window.partitionBy("aoi_id", F.month("init_date"), "month_rank")
    return with_inline_normals(
        forecast_months, lead_window, baseline.holds("init_date")
    )


def mean_daily_rain(
    monthly_rain: DataFrame, baseline: Period = RAIN_BASELINE
) -> DataFrame:
    """Compute ``observed_mean`` per area over all baseline days with non-null rainfall."""
    baseline_months = monthly_rain.where(baseline.meets_month("month_start"))
    return baseline_months.groupBy("aoi_id").agg(
        F.try_divide(F.sum("tp"), F.sum("n_days")).alias("observed_mean")
    )


def mean_step_rain(
    run_months: DataFrame, baseline: Period = RAIN_BASELINE
) -> DataFrame:
    """Compute ``forecast_mean`` per area over all stored steps of baseline runs, regardless of step length."""
    baseline_months = run_months.where(baseline.holds("init_date"))
    return baseline_months.groupBy("aoi_id").agg(
        F.try_divide(F.sum("tp"), F.sum("n_steps")).alias("forecast_mean")
    )


def observed_to_forecast_ratio(
    area_ids: DataFrame, observed: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return the observed and forecast means and their ``ratio`` per area, including areas without data."""
    means = area_ids.join(observed, "aoi_id", "left").join(forecast, "aoi_id", "left")
    return means.withColumn(
        "ratio", F.try_divide("observed_mean", snap_to_zero(F.col("forecast_mean")))
    )

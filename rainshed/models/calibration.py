"""Bias-correct forecast rainfall with a linear regression per area and month rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.functions.numbers import can_correlate, snap_to_zero, coalesce_zero
from rainshed.operators.normals import FORECAST_BASELINE

_REGRESSION_KEY = ["aoi_id", "month_rank"]


def fit_linear_regressions(
    forecast_months: DataFrame,
    monthly_rain: DataFrame,
    training_period: Period = FORECAST_BASELINE,
) -> DataFrame:
    """Fit least-squares regressions of observed on forecast rainfall for all areas in a single aggregation.

    With too few pairs, or zero variance in either variable, the slope is 0 and the intercept is the observed mean.
    """
    observed_months = monthly_rain.where(
        (F.col("n_days") > 0) & training_period.meets_month("month_start")
    )
    forecast = F.col("tp")
    observed = F.col("observed")
    slope = F.when(
        can_correlate(forecast, observed), F.regr_slope(observed, forecast)
    ).otherwise(0.0)
    intercept = F.avg(observed) - slope * F.avg(forecast)
    return (
        forecast_months.where(training_period.holds("init_date"))
        .join(
            observed_months.selectExpr(
                "aoi_id", "month_start AS valid_month", "tp AS observed"
            ),
            ["aoi_id", "valid_month"],
        )
        .groupBy(*_REGRESSION_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
    )


def calibrate(
    forecast_months: DataFrame,
    coefficients: DataFrame,
    training_period: Period = FORECAST_BASELINE,
) -> DataFrame:
    """Apply the regressions to forecast runs initialised after the training period, clipping negative rainfall to 0."""
    slope = F.col("slope")
    intercept = F.col("intercept")
    prediction = snap_to_zero(intercept + slope * F.col("tp"))
    return (
        forecast_months.where(F.col("init_date") > training_period.last)
        .join(coefficients, _REGRESSION_KEY, "left")
        .select(
            "aoi_id",
            "init_date",
            "month_rank",
            F.col("tp").alias("forecast_tp"),
            coalesce_zero(F.col("n_pairs")).alias("n_pairs"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(intercept).alias("intercept"),
            F.when(prediction < 0, 0.0).otherwise(prediction).alias("calibrated_tp"),
        )
    )

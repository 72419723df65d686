"""Verify forecasts against observed rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.numbers import (
    EPSILON,
    round_for_comparison,
    correlation,
    leave_one_out_mean,
)
from rainshed.operators.forecast import dry_odds

NUM_PROBABILITY_BINS = 5


def _with_outcome(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Inner join forecasts to their month's observation with status 'ok', adding its SPI as ``outcome``."""
    outcomes = observed.where("status = 'ok'").selectExpr(
        "aoi_id", "month_start AS valid_month", "spi AS outcome"
    )
    return forecasts.join(outcomes, ["aoi_id", "valid_month"])


def compute_skill(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and correlation per area and lead time for SPI forecasts with status 'ok'."""
    error = F.col("spi") - F.col("outcome")
    return (
        _with_outcome(forecast.where("status = 'ok'"), observed)
        .groupBy("aoi_id", "lead_no")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            correlation(F.col("spi"), F.col("outcome")).alias("correlation"),
        )
    )


def held_out_odds(member_totals: DataFrame) -> DataFrame:
    """Compute dry-month probabilities against the leave-one-year-out mean of comparable runs, to avoid leakage."""
    baseline_key = ["aoi_id", F.month("init_date"), "month_rank"]
    all_years = Window.partitionBy(*baseline_key)
    same_year = Window.partitionBy(*baseline_key, F.year("init_date"))
    rain_sum, rain_count = (
        agg.over(all_years) - agg.over(same_year)
        for agg in (F.sum("tp"), F.count("tp"))
    )
    return dry_odds(
        member_totals.withColumn("tp_mean", F.try_divide(rain_sum, rain_count))
    )


def held_out_outcomes(monthly: DataFrame) -> DataFrame:
    """Flag each observed ``valid_month`` drier than the area's leave-one-year-out mean for that calendar month."""
    baseline = leave_one_out_mean(
        F.col("tp"), Window.partitionBy("aoi_id", F.month("month_start"))
    )
    was_dry = (baseline - F.col("tp") > EPSILON).cast("double").alias("was_dry")
    return monthly.where("n_days > 0").select(
        "aoi_id", F.col("month_start").alias("valid_month"), was_dry
    )


def compute_reliability(probabilities: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the observed dry-month frequency and Brier score per month rank and probability bin.

    Forecasts are well calibrated where ``dry_share`` is close to ``mean_odds``.
    """
    dry_prob = F.col("dry_odds")
    was_dry = F.col("was_dry")
    bin_index = F.least(
        round_for_comparison(dry_prob * NUM_PROBABILITY_BINS).cast("int"),
        F.lit(NUM_PROBABILITY_BINS - 1),
    )
    return (
        probabilities.join(outcomes, ["aoi_id", "valid_month"])
        .where(dry_prob.isNotNull() & was_dry.isNotNull())
        .groupBy(
            "month_rank",
            (bin_index * (100 // NUM_PROBABILITY_BINS)).alias("from_percent"),
        )
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(dry_prob).alias("mean_odds"),
            F.avg(was_dry).alias("dry_share"),
            F.avg((dry_prob - was_dry) ** 2).alias("brier_score"),
        )
    )

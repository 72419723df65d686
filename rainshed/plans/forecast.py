"""Queries on the seasonal ensemble forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import baselines, grids
from rainshed.models import calibration
from rainshed.operators import forecast, normals, rain, spi, verification
from rainshed.operators.climate import AreaClimate
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store


def _forecast_months(increments: DataFrame) -> DataFrame:
    return forecast.first_months(forecast.aggregate_run_months(increments))


def _dry_odds(increments: DataFrame) -> DataFrame:
    return forecast.dry_odds(
        normals.with_inline_forecast_normals(forecast.member_totals(increments))
    )


def forecast_grid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the forecast grid, partitioned by run, and report the completeness of each run."""
    return grids.ingest_forecasts(Inputs(spark, folder), Store.scratch(spark))


def ensemble_member_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return rainfall per listed area, run, member and step, as input for streamflow or crop models."""
    return AreaClimate(Inputs(spark, folder)).from_increments(
        lambda df: df.withColumnRenamed("increment", "tp")
    )


def ensemble_mean_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ensemble mean rainfall per listed area, run and step, excluding all-zero members."""
    return AreaClimate(Inputs(spark, folder)).from_increments(forecast.ensemble_mean)


def ensemble_member_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the members of each area's runs that are dropped, have gaps or have decreasing cumulative totals."""
    return AreaClimate(Inputs(spark, folder)).from_increments(forecast.audit_members)


def forecast_months(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listed area's forecast totals for the first seven months of every run."""
    return AreaClimate(Inputs(spark, folder)).from_increments(_forecast_months)


def ensemble_dry_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ensemble spread and the probability of below-normal monthly rainfall."""
    return AreaClimate(Inputs(spark, folder)).from_increments(_dry_odds)


def forecast_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-of-sample reliability of dry-month probabilities across all areas and dates."""
    climate = AreaClimate(Inputs(spark, folder))
    probabilities = climate.from_increments(
        lambda df: verification.held_out_odds(forecast.member_totals(df))
    )
    outcomes = climate.from_rain_months(
        lambda df: verification.held_out_outcomes(rain.monthly_totals(df))
    )
    return verification.compute_reliability(probabilities, outcomes)


def orphan_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts that match no rain event because they start mid-month or in a month without observations."""
    climate = AreaClimate(
        Inputs(spark, folder), period=spi.SCORED_PERIOD
    ).reduce_grids()
    return spi.orphan_forecasts(
        climate.forecast_months(), climate.rain_months(), spi.SCORED_PERIOD
    )


def forecast_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1993-2019 forecast rainfall normals per listed area, start month and month rank."""
    return baselines.store_forecast_normals(Inputs(spark, folder), Store.scratch(spark))


def forecast_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of mean observed to mean forecast rainfall per listed area."""
    return baselines.store_forecast_ratios(Inputs(spark, folder), Store.scratch(spark))


def forecast_spi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SPI against the forecast climatology for the six months after each run's first month."""
    return AreaClimate(Inputs(spark, folder)).from_increments(
        lambda df: spi.forecast_scores(_forecast_months(df))
    )


def blended_spi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SPI for each run's first month, blending twelve observed days with the forecast for the rest."""
    climate = AreaClimate(Inputs(spark, folder)).reduce_grids()
    return spi.blended_scores(
        climate.monthly_rain(), climate.forecast_months(), climate.rain_normals()
    )


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skill of forecast SPI against observed SPI, per area and lead time."""
    climate = AreaClimate(Inputs(spark, folder)).reduce_grids()
    return verification.compute_skill(climate.forecast_spi(), climate.observed_spi())


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate forecasts from 2020 onward using per-area regressions of observed on forecast rainfall."""
    climate = AreaClimate(Inputs(spark, folder)).reduce_grids()
    regressions = calibration.fit_linear_regressions(
        climate.forecast_months(), climate.monthly_rain()
    )
    return calibration.calibrate(climate.forecast_months(), regressions)

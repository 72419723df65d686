"""Queries on observed rainfall, and the precipitation job that joins it with the forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import baselines, products
from rainshed.jobs import grids as grid_jobs
from rainshed.models import regimes
from rainshed.operators import drainage, extremes, grids, normals, rain, seasons, spi
from rainshed.operators.areas import get_rain_skip_reasons
from rainshed.operators.climate import AreaClimate
from rainshed.operators.zones import centre_weights
from rainshed.session import run_concurrently
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store
from rainshed.streaming import rain as live_rain


def _rain_normals(climate: AreaClimate) -> DataFrame:
    return climate.from_rain_months(
        lambda df: normals.rain_normals(rain.monthly_totals(df))
    )


def rain_grid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the observed rainfall grid and report data quality per tile and month."""
    return grid_jobs.ingest_rain(Inputs(spark, folder), Store.scratch(spark))


def wet_day_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wet-day rainfall quantiles per tile and calendar month."""
    return grids.wet_day_quantiles(Inputs(spark, folder).read("rain_grid"))


def area_daily_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rainfall per listed area, weighting cells by their overlap with the area."""
    return AreaClimate(Inputs(spark, folder)).from_rain_months(rain.daily_rain)


def area_daily_rain_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rainfall per listed area as the unweighted mean of the cells whose centres it contains."""
    return AreaClimate(Inputs(spark, folder), weigh=centre_weights).from_rain_months(
        rain.daily_rain
    )


def area_monthly_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rainfall totals per listed area for each month and for its first twelve days."""
    return AreaClimate(Inputs(spark, folder)).from_rain_months(rain.monthly_totals)


def rain_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wet-day count, longest dry spell and maximum rainfall per listed area and year."""
    return AreaClimate(Inputs(spark, folder)).from_rain_months(extremes.yearly_extremes)


def rainy_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rainy season onset, cessation and total rainfall per listed area and year."""
    return AreaClimate(Inputs(spark, folder)).from_rain_months(seasons.rainy_seasons)


def late_rain_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area-months whose totals were restated by late data published after the month closed."""
    return grid_jobs.restate_monthly_rain(Inputs(spark, folder), Store.scratch(spark))


def waterbody_catchment_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lake's monthly rainfall over all basins that drain into it."""
    inputs = Inputs(spark, folder)
    climate = AreaClimate(inputs)
    return drainage.catchment_rain(
        inputs.read("areas"),
        climate.listed,
        climate.from_rain_months(rain.monthly_totals),
    )


def rain_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1981-2019 rainfall normals per listed area and calendar month."""
    return baselines.store_rain_normals(Inputs(spark, folder), Store.scratch(spark))


def rain_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster areas into at most six groups by seasonal rainfall profile."""
    return regimes.cluster_profiles(
        regimes.build_rain_profiles(_rain_normals(AreaClimate(Inputs(spark, folder))))
    )


def area_baseline_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three baselines into the listed areas' properties and return the flattened properties."""
    return baselines.refresh_baselines(Inputs(spark, folder), Store.scratch(spark))


def changed_area_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baselines incrementally, only for the listed areas that uploads added or changed."""
    return baselines.refresh_uploaded_areas(Inputs(spark, folder), Store.scratch(spark))


def observed_spi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SPI as the z-score of each listed area's monthly rainfall against its own climatology."""
    climate = AreaClimate(Inputs(spark, folder))
    return climate.from_rain_months(
        lambda df: spi.score_series(rain.monthly_totals(df))
    )


def multi_month_spi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SPI over rolling 3-, 6- and 12-month windows to identify seasonal and long-term droughts."""
    return AreaClimate(Inputs(spark, folder)).from_rain_months(
        lambda df: spi.score_series(
            spi.rolling_totals(rain.monthly_totals(df)), ("aoi_id", "span_months")
        )
    )


def cell_spi_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly SPI per grid cell, producing a drought map independent of area definitions."""
    cell_months = rain.assemble_month_rows(
        rain.cell_stretches(Inputs(spark, folder).read("rain_grid")), "cell_id"
    )
    return spi.score_series(rain.monthly_totals(cell_months, "cell_id"), ("cell_id",))


def stream_observed_spi(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring stream over the full grid and return the monthly SPI."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark)
    jobs = baselines.store_cell_weights, baselines.store_rain_normals
    run_concurrently(spark, *(partial(job, inputs, store) for job in jobs))
    live_rain.start_scores(inputs, store).awaitTermination()
    return live_rain.live_scores(store)


def precipitation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build one event per listed area and month with its observed, blended and six forecast SPI values."""
    return products.run_precipitation(Inputs(spark, folder), Store.scratch(spark))


def precipitation_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the precipitation job's outcome for every area, including unmatched and unscored records."""
    climate = AreaClimate(Inputs(spark, folder)).reduce_grids()
    return spi.build_run_report(
        get_rain_skip_reasons(climate.shapes),
        climate.observed_spi(),
        climate.forecast_months(),
    )

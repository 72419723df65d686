"""Queries that detect, rank and forecast droughts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.models import outlook
from rainshed.operators import drought, farmland, panel
from rainshed.operators.areas import filter_listed_areas, shapes_with_listings
from rainshed.operators.climate import AreaClimate
from rainshed.operators.imagery import AreaImagery
from rainshed.operators.shapes import parse_shapes
from rainshed.plans.forecast import forecast_spi
from rainshed.plans.rain import cell_spi_map, observed_spi
from rainshed.session import run_concurrently
from rainshed.sources.inputs import Inputs


def drought_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's drought spells with their start, end, duration and severity."""
    return drought.find_drought_spells(observed_spi(spark, folder))


def drought_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count areas per drought class and month, for farmland, basins and both combined."""
    listed_areas = filter_listed_areas(
        shapes_with_listings(Inputs(spark, folder).read("areas"))
    )
    return drought.count_areas_by_drought_class(
        observed_spi(spark, folder), listed_areas
    )


def driest_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten areas with the most severe rainfall deficit in each month."""
    return drought.rank_driest_areas(observed_spi(spark, folder))


def drought_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find drought regions as connected components of dry cells across space and consecutive months."""
    return drought.find_drought_regions(
        cell_spi_map(spark, folder), Inputs(spark, folder).read("grid_cells")
    )


def crop_stress_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify farmland in drought by whether the rainfall deficit has affected soil moisture or crops."""
    inputs = Inputs(spark, folder)
    products = run_concurrently(
        spark,
        lambda: observed_spi(spark, folder),
        lambda: AreaImagery.for_vegetation(inputs).ndvi_events(),
        lambda: AreaImagery.for_moisture(inputs).moisture_events(),
    )
    return farmland.classify_stress_stages(
        panel.build_monthly_panel(*products), inputs.read("areas")
    )


def basin_farmland_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each basin's farmland is in drought each month."""
    return farmland.basin_exposure(
        observed_spi(spark, folder), parse_shapes(Inputs(spark, folder).read("areas"))
    )


def forecast_drought_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Track drought warnings for upcoming months as successive forecasts raise, maintain and lift them."""
    return drought.derive_warnings(forecast_spi(spark, folder))


def drought_outlook_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the drought probability for each month from 2020 onward, at a one-month lead time."""
    climate = AreaClimate(Inputs(spark, folder)).reduce_grids()
    return outlook.predict_drought_probabilities(
        climate.observed_spi(), climate.forecast_spi()
    )

"""Queries on the scene catalogue, vegetation and soil moisture, and on all products combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import products
from rainshed.operators import moisture, panel, patches, rain, scenes, vegetation
from rainshed.operators.climate import AreaClimate
from rainshed.operators.imagery import AreaImagery
from rainshed.operators.shapes import parse_shapes
from rainshed.plans.rain import observed_spi
from rainshed.session import run_concurrently
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store
from rainshed.streaming import imagery as live_imagery


def _load_boxes_and_catalogue(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return scenes.area_boxes(parse_shapes(inputs.read("areas"))), scenes.catalogue(
        inputs.read("scenes")
    )


def _load_optical_imagery(spark: SparkSession, folder: str) -> AreaImagery:
    return AreaImagery.for_vegetation(Inputs(spark, folder))


def scene_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the scenes whose footprints intersect each area's bounding box."""
    matches = scenes.find_scenes(*_load_boxes_and_catalogue(Inputs(spark, folder)))
    return matches.select("aoi_id", "scene_id", "scene_date", "collection_name")


def best_monthly_scene(spark: SparkSession, folder: str) -> DataFrame:
    """Select the least cloudy optical scene that fully covers each area, per month."""
    return scenes.clearest_per_month(*_load_boxes_and_catalogue(Inputs(spark, folder)))


def scene_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize revisit frequency, longest gap and fetch backlog per area and collection."""
    inputs = Inputs(spark, folder)
    fetched_keys = (
        patches.filter_full_resolution(inputs.read("scene_patches"))
        .select(*patches.IMAGE_KEY)
        .distinct()
    )
    return scenes.summarize_coverage(
        scenes.find_scenes(*_load_boxes_and_catalogue(inputs)), fetched_keys
    )


def stream_scene_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trigger stream over the full catalogue and return the queued runs."""
    store = Store.scratch(spark)
    live_imagery.start_triggers(Inputs(spark, folder), store).awaitTermination()
    return store.read(live_imagery.SCENE_TRIGGERS)


def patch_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Mosaic patches into images, returning one row per pixel with padding removed."""
    return patches.mosaic(Inputs(spark, folder).read("scene_patches"))


def ndvi_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean NDVI over each area's bounding box per optical scene."""
    return products.run_vegetation(Inputs(spark, folder), Store.scratch(spark))


def ndvi_within_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean NDVI over both the exact geometry and the bounding box of each area."""
    imagery = _load_optical_imagery(spark, folder)
    return vegetation.within_shape(
        imagery.images, imagery.scanned_patches(), imagery.shapes
    )


def ndvi_monthly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's monthly NDVI anomaly against the same calendar month in other years."""
    return vegetation.with_anomaly(
        vegetation.monthly_ndvi(_load_optical_imagery(spark, folder).ndvi_events())
    )


def ndvi_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled NDVI time series at ten-day intervals per area."""
    return vegetation.fill_gaps(_load_optical_imagery(spark, folder).ndvi_events())


def ndvi_peak_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cloud-free, maximum-NDVI composite per area and year."""
    return vegetation.peak_composite(_load_optical_imagery(spark, folder).patches())


def ndvi_pixel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute NDVI quantiles over all pixels per area and year."""
    return vegetation.pixel_quantiles(_load_optical_imagery(spark, folder).patches())


def ndvi_rain_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each area's NDVI with its rainfall at lags of 0 to 3 months."""
    monthly_rain = AreaClimate(Inputs(spark, folder)).from_rain_months(
        rain.monthly_totals
    )
    return vegetation.rain_correlation(
        vegetation.monthly_ndvi(_load_optical_imagery(spark, folder).ndvi_events()),
        monthly_rain,
    )


def soil_moisture_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean soil moisture over each area's bounding box per radar scene."""
    return products.run_soil_moisture(Inputs(spark, folder), Store.scratch(spark))


def radar_moisture_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-pixel relative soil moisture from backscatter, using one time series per orbit direction."""
    return moisture.retrieve_moisture(
        AreaImagery.for_backscatter(Inputs(spark, folder)).patches()
    )


def soil_moisture_after_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Join each listed area's soil moisture readings with antecedent rainfall."""
    inputs = Inputs(spark, folder)
    climate = AreaClimate(inputs)
    readings = (
        AreaImagery.for_moisture(inputs)
        .moisture_events()
        .join(climate.listed, "aoi_id", "semi")
    )
    return moisture.with_preceding_rain(
        readings.drop("label", "n_pixels"), climate.rain_months()
    )


def area_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a panel of rainfall, vegetation, soil moisture and water extent per area and month."""
    inputs = Inputs(spark, folder)
    product_dfs = run_concurrently(
        spark,
        lambda: observed_spi(spark, folder),
        lambda: AreaImagery.for_vegetation(inputs).ndvi_events(),
        lambda: AreaImagery.for_moisture(inputs).moisture_events(),
        lambda: AreaImagery.for_water(inputs).water_events(),
    )
    return panel.build_monthly_panel(*product_dfs)


def event_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the output of the four event jobs to the JSON feed and summarize it per label and year."""
    return products.export_feed(Inputs(spark, folder), Store.scratch(spark))

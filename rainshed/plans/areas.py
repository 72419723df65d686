"""Queries on area geometries, listings, uploads and drainage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import areas as area_jobs
from rainshed.jobs import baselines
from rainshed.operators import areas, drainage, uploads
from rainshed.operators.shapes import with_surface_and_centroid, parse_shapes
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store


def _load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return parse_shapes(Inputs(spark, folder).read("areas"))


def area_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's geometry type, bounding box, surface area and centroid."""
    return with_surface_and_centroid(_load_shapes(spark, folder)).select(
        "aoi_id", "kind", "box.*", "surface", "centroid_x", "centroid_y"
    )


def area_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the areas processed by the rainfall jobs: all farmland, and basins that intersect the region."""
    return areas.explode_listings(
        areas.shapes_with_listings(Inputs(spark, folder).read("areas"))
    )


def area_basin_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each field, lake or asset to its smallest containing basin."""
    return areas.assign_basins(_load_shapes(spark, folder))


def area_cell_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each rainfall and forecast cell covered by each listed area."""
    return baselines.store_cell_weights(Inputs(spark, folder), Store.scratch(spark))


def campaign_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the numbered areas of a rainfall campaign and whether each is pending."""
    return area_jobs.plan_campaign(Inputs(spark, folder), Store.scratch(spark))


def feature_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded feature and report the reason for any rejection."""
    return area_jobs.validate_uploads(Inputs(spark, folder), Store.scratch(spark))


def upload_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded collection's feature counts, first feature id and bounding box."""
    return uploads.collection_bounds(
        uploads.check_uploads(Inputs(spark, folder).read("area_uploads"))
    )


def area_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the uploaded features and report whether each area was kept, updated or inserted."""
    return area_jobs.merge_uploads(Inputs(spark, folder), Store.scratch(spark))


def upstream_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's drainage outlet and number of upstream areas."""
    return drainage.trace_catchments(Inputs(spark, folder).read("areas"))

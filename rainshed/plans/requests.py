"""Queries that serve run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import requests as request_jobs
from rainshed.operators import requests, scenes
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store


def run_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request and apply defaults to its date range and collection."""
    return request_jobs.plan_runs(Inputs(spark, folder), Store.scratch(spark))


def requested_precipitation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build precipitation events for each request's area, date range and outputs."""
    return request_jobs.serve_rain_runs(Inputs(spark, folder), Store.scratch(spark))


def requested_scene_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the scenes matching each imagery request's date range and filters, up to its item limit."""
    inputs = Inputs(spark, folder)
    plan = requests.plan_requests(inputs.read("run_requests"), inputs.read("areas"))
    matches = requests.search_requests(
        plan, inputs.read("areas"), scenes.catalogue(inputs.read("scenes"))
    )
    return matches.select("run_id", "scene_id", "aoi_id", "scene_date", "hit_no")


def requested_scene_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build vegetation, soil moisture and water events for each imagery request."""
    return request_jobs.serve_scene_runs(Inputs(spark, folder), Store.scratch(spark))

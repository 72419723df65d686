"""Process all run requests in one batch. Finished runs are never written again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.jobs.areas import load_current_areas
from rainshed.jobs.baselines import (
    join_months_with_normals,
    prepare_climate_for_scoring,
)
from rainshed.operators import events, requests, spi
from rainshed.operators.areas import SOUTHERN_AFRICA, Region
from rainshed.operators.patches import filter_usable_patches
from rainshed.operators.predictors import PixelRule, Predictor
from rainshed.operators.scenes import catalogue
from rainshed.operators.skew import salted_join
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction

RUN_PLAN = Table("run_plan", key=("run_id",))
REJECTED_RUNS = Table("refused_runs", key=("run_id",))
FINISHED_RUNS = Table("finished_runs", key=("run_id",))
RAIN_RUN_EVENTS = Table("rain_run_events")
SCENE_RUN_EVENTS = Table("scene_run_events")


def _record_rejected_runs(txn: Transaction, plan: DataFrame) -> None:
    rejected = plan.where("status != 'ok'").select(
        "run_id", "flow_name", "aoi_id", F.col("status").alias("reason")
    )
    txn.upsert(REJECTED_RUNS, rejected, scope=plan)


def _record_finished_runs(txn: Transaction, plan: DataFrame) -> None:
    txn.append(FINISHED_RUNS, plan.where("status = 'ok'").select("run_id", "flow_name"))
    _record_rejected_runs(txn, plan)


def _get_plan_period(plan: DataFrame) -> Period | None:
    first_date, last_date = plan.selectExpr("min(first_date)", "max(last_date)").first()
    return first_date and Period(first_date, last_date)


def plan_runs(inputs: Inputs, store: Store) -> DataFrame:
    """Validate all requests, apply defaults and record the rejected ones; return the plan."""
    with store.transaction() as txn:
        plan = txn.stage(
            requests.plan_requests(
                inputs.read("run_requests"), load_current_areas(inputs, store)
            )
        )
        txn.upsert(RUN_PLAN, plan)
        _record_rejected_runs(txn, plan)
    return store.read(RUN_PLAN).select(
        "run_id", "status", "first_date", "last_date", "collection_name"
    )


def serve_rain_runs(
    inputs: Inputs, store: Store, region: Region = SOUTHERN_AFRICA
) -> DataFrame:
    """Process pending rain requests using the stored climatologies; return the events of all rain runs so far.

    Grids are aggregated only for the requested areas, from the earliest start date to the latest end date.
    """
    areas = load_current_areas(inputs, store)
    rain_requests = inputs.read("run_requests").where(
        F.col("flow_name") == requests.RAIN_FLOW
    )
    with store.transaction() as txn:
        plan = txn.stage(
            requests.plan_requests(txn.unseen(FINISHED_RUNS, rain_requests), areas)
        )
        runs = plan.where("status = 'ok'").select(
            "run_id", "aoi_id", "first_date", "last_date", "outputs"
        )
        period = _get_plan_period(runs) or spi.SCORED_PERIOD
        climate = prepare_climate_for_scoring(
            inputs, store, load_current_areas(inputs, store, runs), region, period
        )
        run_months = salted_join(
            runs, join_months_with_normals(store, climate), ["aoi_id"], row_id="run_id"
        )
        txn.append(
            RAIN_RUN_EVENTS,
            events.with_rain_values(spi.score_runs(run_months, "run_id")),
        )
        _record_finished_runs(txn, requests.reject_unlisted_areas(plan, climate.listed))
    return store.read(RAIN_RUN_EVENTS).select(
        "run_id", "event_date", "aoi_id", *spi.SCORE_COLUMNS
    )


def serve_scene_runs(
    inputs: Inputs, store: Store, predictor: Predictor = PixelRule()
) -> DataFrame:
    """Process pending vegetation, soil moisture and water requests; return the events of all scene runs so far."""
    areas = load_current_areas(inputs, store)
    scene_requests = inputs.read("run_requests").where(
        F.col("flow_name") != requests.RAIN_FLOW
    )
    with store.transaction() as txn:
        plan = txn.stage(
            requests.plan_requests(txn.unseen(FINISHED_RUNS, scene_requests), areas)
        )
        matched_scenes = requests.search_requests(
            plan, areas, catalogue(inputs.read("scenes"))
        )
        patches = filter_usable_patches(
            inputs.read_patches("scene_patches", _get_plan_period(plan))
        )
        scene_events = requests.requested_scene_events(
            matched_scenes, patches, predictor
        )
        txn.append(SCENE_RUN_EVENTS, events.with_scene_values(scene_events, "amount"))
        _record_finished_runs(txn, plan)
    return store.read(SCENE_RUN_EVENTS).select(*scene_events.columns)

"""Event jobs for rain, vegetation, soil moisture and water extent, and their combined feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.jobs import baselines
from rainshed.jobs.areas import (
    BUCKET,
    CAMPAIGN_COMPLETED_AREAS,
    AreaSelection,
    add_bucket_column,
    load_current_areas,
    plan_campaign,
    record_skipped_areas,
    with_baselines,
)
from rainshed.operators import events, imagery, moisture, properties, spi
from rainshed.operators.areas import SOUTHERN_AFRICA, Region, get_rain_skip_reasons
from rainshed.operators.climate import AreaClimate
from rainshed.operators.imagery import AreaImagery
from rainshed.operators.predictors import PixelRule, Predictor
from rainshed.operators.pruning import prune_by_keys
from rainshed.operators.scenes import RADAR_SEARCH, VEGETATION_SEARCHES, Search
from rainshed.operators.zones import FORECAST_GRID, GRIDS, RAIN_GRID, cover_weights
from rainshed.session import materialize, run_concurrently
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction

_DAY_RANGE_COLUMNS = ("first_day", "last_day")
EVENTS = Table(
    "events",
    key=("label", "aoi_id", "datetime", "scene_id"),
    partition_by=("label", "event_year", BUCKET),
)
# Partial months look like droughts against a full month's normal, so they never replace the full-month event.
PARTIAL_MONTH_EVENTS = Table(
    "part_month_events",
    key=("aoi_id", *_DAY_RANGE_COLUMNS),
    partition_by=("event_year", BUCKET),
)
ORPHAN_FORECASTS = Table(
    "orphan_forecasts", key=("aoi_id", "init_date"), partition_by=(BUCKET,)
)
PIXEL_MOISTURE = Table("pixel_moisture", key=("aoi_id",), partition_by=(BUCKET,))
EVENT_FEED = Table("event_feed", partition_by=("label",), file_format="text")


def _get_required_grids(outputs: Sequence[str]) -> Sequence[str]:
    if unknown := sorted(set(outputs) - set(spi.OUTPUTS)):
        raise ValueError(f"Unknown outputs {unknown}; choose from {list(spi.OUTPUTS)}.")
    return GRIDS if set(outputs) - {spi.OBSERVED} else (RAIN_GRID,)


def _upsert_scores(
    txn: Transaction,
    table: Table,
    months: DataFrame,
    unrequested_columns: Sequence[str],
    *day_columns: str,
) -> None:
    """Upsert the months' events, preserving the stored scores of outputs that the run did not request."""

    def to_records(df: DataFrame) -> DataFrame:
        return add_bucket_column(
            events.to_event_records(events.with_rain_values(df), *day_columns)
        )

    scope = to_records(months)
    if unrequested_columns:
        stored = txn.stored_near(table, scope).selectExpr(
            "aoi_id", "datetime AS event_date", *day_columns, "keyed_values"
        )
        stored_scores = events.extract_scores(F.col("keyed_values"))
        months = months.join(stored, ["aoi_id", "event_date", *day_columns], "left")
        months = months.withColumns(
            {column: stored_scores[column] for column in unrequested_columns}
        )
    txn.upsert(table, to_records(months), scope)


def _score_and_store(
    txn: Transaction,
    climate: AreaClimate,
    normals: Mapping[str, DataFrame],
    period: Period,
    outputs: Sequence[str],
) -> DataFrame:
    """Score the period against each grid's normals, store the events and orphan forecasts, and return the scores."""
    forecast_args = []
    if FORECAST_GRID in normals:
        forecast_args = [
            climate.forecast_months().where(period.holds("init_date")),
            normals[FORECAST_GRID],
        ]
    scores = materialize(
        spi.score_window(
            climate.window_totals(period), normals[RAIN_GRID], *forecast_args
        )
    )
    if forecast_args:
        forecast_runs = add_bucket_column(
            scores.where("has_forecast").selectExpr(
                "aoi_id", "event_date AS init_date", "has_rain"
            )
        )
        orphans = (
            forecast_runs.where("NOT has_rain")
            .drop("has_rain")
            .withColumn("reason", spi.unmatched_forecast_reason())
        )
        txn.upsert(ORPHAN_FORECASTS, orphans, scope=forecast_runs)

    unrequested_columns = [
        name
        for output, names in spi.COLUMNS_BY_OUTPUT.items()
        if output not in outputs
        for name in names
    ]
    first_day = F.greatest("event_date", F.lit(period.first))
    last_day = F.least(F.last_day("event_date"), F.lit(period.last))
    months = scores.where("has_rain").withColumns(
        {"first_day": first_day, "last_day": last_day}
        | dict.fromkeys(unrequested_columns, F.lit(None).cast("double"))
    )
    is_full_month = F.expr("first_day = event_date AND last_day = last_day(event_date)")
    _upsert_scores(txn, EVENTS, months.where(is_full_month), unrequested_columns)
    if period != period.whole_months():
        _upsert_scores(
            txn,
            PARTIAL_MONTH_EVENTS,
            months.where(~is_full_month),
            unrequested_columns,
            *_DAY_RANGE_COLUMNS,
        )
    return months


def run_precipitation(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = spi.SCORED_PERIOD,
    outputs: Sequence[str] = spi.OUTPUTS,
    region: Region = SOUTHERN_AFRICA,
    reuse_weights: bool = False,
) -> DataFrame:
    """Score the listed areas' monthly rain against the stored climatologies; store and return the events.

    Only the requested outputs are replaced, and forecasts are not read if only observed scores are requested.
    Partial months are stored separately, keyed by their date range. ``reuse_weights`` reuses the stored cell
    weights of unchanged shapes.
    """
    grids = _get_required_grids(outputs)
    weighting = (
        baselines.make_cached_weighting(store) if reuse_weights else cover_weights
    )
    areas = load_current_areas(inputs, store, area_ids)
    climate = baselines.prepare_climate_for_scoring(
        inputs, store, areas, region, period, weighting, grids
    )
    normals = {grid: baselines.NORMALS[grid].read(store) for grid in grids}
    if area_ids is not None:
        normals = {
            grid: prune_by_keys(df, climate.listed.select("aoi_id"))
            for grid, df in normals.items()
        }
    with store.transaction() as txn:
        record_skipped_areas(
            txn, {"precipitation": get_rain_skip_reasons(climate.shapes)}
        )
        months = _score_and_store(txn, climate, normals, period, outputs)
    return months.select(
        "aoi_id",
        "event_date",
        F.lit(events.RAIN_LABEL).alias("label"),
        *spi.SCORE_COLUMNS,
    )


def run_precipitation_from_properties(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = spi.SCORED_PERIOD,
    outputs: Sequence[str] = spi.OUTPUTS,
    region: Region = SOUTHERN_AFRICA,
) -> DataFrame:
    """Run the rain job with the climatologies in the areas' properties; no grid data before the period is needed.

    Missing entries are never computed. Areas with missing or invalid climatologies are
    recorded as skipped under the job name 'carried_normals'.
    """
    grids = _get_required_grids(outputs)
    areas = with_baselines(store, load_current_areas(inputs, store, area_ids))
    climate = baselines.build_area_climate(inputs, areas, region, period).reduce_grids(
        grids
    )
    with store.transaction() as txn:
        embedded_normals = txn.stage(
            properties.carried_normals(areas.join(climate.listed, "aoi_id", "semi"))
        )
        skip_reasons = properties.check_carried_baselines(embedded_normals, grids)
        record_skipped_areas(
            txn,
            {
                "precipitation": get_rain_skip_reasons(climate.shapes),
                "carried_normals": skip_reasons,
            },
        )
        normals = {
            grid: embedded_normals.select("aoi_id", F.inline(grid)) for grid in grids
        }
        months = _score_and_store(txn, climate, normals, period, outputs)
    return months.select("aoi_id", "event_date", "has_baseline", *spi.SCORE_COLUMNS)


def run_campaign(
    inputs: Inputs,
    store: Store,
    skip: int = CAMPAIGN_COMPLETED_AREAS,
    region: Region = SOUTHERN_AFRICA,
    period: Period = spi.SCORED_PERIOD,
) -> DataFrame:
    """Plan or resume a campaign and run the rain job for all its remaining areas at once; return the events."""
    remaining_areas = plan_campaign(inputs, store, skip, region, period).where("to_run")
    return run_precipitation(inputs, store, remaining_areas, period, region=region)


def _publish_scene_events(
    store: Store,
    job_name: str,
    images: AreaImagery,
    scene_events: DataFrame,
    value_column: str,
) -> DataFrame:
    scene_events = materialize(scene_events)
    with store.transaction() as txn:
        txn.upsert(
            EVENTS,
            add_bucket_column(
                events.to_event_records(
                    events.with_scene_values(scene_events, value_column)
                )
            ),
        )
        record_skipped_areas(txn, {job_name: images.obstacles()})
    return scene_events


def run_vegetation(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = imagery.VEGETATION_PERIOD,
    searches: Sequence[Search] = VEGETATION_SEARCHES,
) -> DataFrame:
    """Store and return the mean NDVI of each area's bounding box in every scene that matches the searches."""
    images = AreaImagery(
        inputs, tuple(searches), period, load_current_areas(inputs, store, area_ids)
    )
    return _publish_scene_events(
        store, "ndvi", images, images.ndvi_events(), "mean_value"
    )


def run_soil_moisture(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = imagery.MOISTURE_PERIOD,
) -> DataFrame:
    """Store and return the mean soil moisture of each area's bounding box in every radar scene."""
    images = AreaImagery(
        inputs, (RADAR_SEARCH,), period, load_current_areas(inputs, store, area_ids)
    )
    return _publish_scene_events(
        store, "soil_moisture", images, images.moisture_events(), "mean_value"
    )


def retrieve_soil_moisture(
    inputs: Inputs, store: Store, area_ids: AreaSelection = None, orbit: str = "each"
) -> DataFrame:
    """Compute and store per-pixel soil moisture from the areas' full radar history; return the table.

    A new satellite pass can change a pixel's value range, so all of an area's rows are replaced.
    """
    areas = load_current_areas(inputs, store, area_ids)
    readings = moisture.retrieve_moisture(
        AreaImagery.for_backscatter(inputs, areas).patches(), orbit
    )
    with store.transaction() as txn:
        txn.upsert(
            PIXEL_MOISTURE, add_bucket_column(readings), scope=add_bucket_column(areas)
        )
    return store.read(PIXEL_MOISTURE).drop(BUCKET)


def run_water(
    inputs: Inputs,
    store: Store,
    area_ids: AreaSelection = None,
    period: Period = imagery.WATER_PERIOD,
    constellations: Sequence[str] = imagery.CONSTELLATIONS,
    predictor: Predictor = PixelRule(),
) -> DataFrame:
    """Store and return the water pixel count of each area's bounding box in every scene of the constellations."""
    searches = imagery.water_searches(constellations)
    images = AreaImagery(
        inputs, searches, period, load_current_areas(inputs, store, area_ids)
    )
    return _publish_scene_events(
        store, "water", images, images.water_events(predictor), "water_pixels"
    )


def export_feed(inputs: Inputs, store: Store) -> DataFrame:
    """Run all four jobs and export the event table as JSON Lines partitioned by label; return a summary."""
    jobs = (run_precipitation, run_vegetation, run_soil_moisture, run_water)
    run_concurrently(inputs.spark, *(partial(job, inputs, store) for job in jobs))
    with store.transaction() as txn:
        txn.overwrite(EVENT_FEED, events.to_feed_documents(store.read(EVENTS)))
    return events.summarize_feed(store.read(EVENT_FEED))

"""Compute and store the baselines used to calculate rain scores.

Weights and baselines are stored with the hash of the shape they were computed for. When an area's geometry
changes, through an upload or in the input table, they are treated as missing and recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import any_of, first_matching_name, let
from rainshed.functions.dates import Period
from rainshed.functions.documents import OVERSIZED
from rainshed.jobs import areas as area_jobs
from rainshed.jobs.areas import (
    BUCKET,
    AreaSelection,
    add_bucket_column,
    load_current_areas,
)
from rainshed.operators import properties, spi, uploads
from rainshed.operators.areas import (
    SOUTHERN_AFRICA,
    Region,
    filter_listed_areas,
    shapes_with_listings,
)
from rainshed.operators.climate import AreaClimate
from rainshed.operators.normals import FORECAST_BASELINE, RAIN_BASELINE
from rainshed.operators.shapes import SHAPE_KEY, shape_hash
from rainshed.operators.zones import (
    FORECAST_GRID,
    GRIDS,
    RAIN_GRID,
    WeightingRule,
    cover_weights,
    precomputed_weighting,
)
from rainshed.session import materialize
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction

CELL_WEIGHTS = Table("cell_weights", key=("aoi_id",), partition_by=(BUCKET,))
BASELINE_YEARS = RAIN_BASELINE.spanning(FORECAST_BASELINE)


@dataclass(frozen=True)
class Baseline:
    """A baseline definition: table name, source grids, compute function and the area property that mirrors it."""

    name: str
    grids: tuple[str, ...]
    compute: Callable[..., DataFrame]
    property_name: str
    to_document: Callable[[Column], Column]

    @property
    def table(self) -> Table:
        """The table that stores this baseline."""
        return Table(self.name, key=("aoi_id",), partition_by=(BUCKET,))

    def gather(self, df: DataFrame) -> DataFrame:
        """Collect each area's few rows into a struct of ``rows`` and ``document``, named after the baseline."""
        grouped = df.groupBy("aoi_id").agg(
            F.collect_list(F.struct(*df.columns[1:])).alias("rows")
        )
        document = let(F.sort_array("rows"), self.to_document).alias("document")
        return grouped.select("aoi_id", F.struct("rows", document).alias(self.name))

    def read(self, store: Store) -> DataFrame:
        """Read the stored baseline without its shape hash and bucket columns."""
        return store.read(self.table).drop("shape_hash", BUCKET)


RAIN_NORMALS = Baseline(
    "rain_normals",
    (RAIN_GRID,),
    AreaClimate.rain_normals,
    properties.RAIN_PROPERTY,
    properties.rain_document,
)
FORECAST_NORMALS = Baseline(
    "forecast_normals",
    (FORECAST_GRID,),
    AreaClimate.forecast_normals,
    properties.FORECAST_PROPERTY,
    properties.forecast_document,
)
FORECAST_RATIOS = Baseline(
    "forecast_ratios",
    GRIDS,
    AreaClimate.forecast_ratio,
    properties.RATIO_PROPERTY,
    properties.ratio_document,
)
BASELINES = (RAIN_NORMALS, FORECAST_NORMALS, FORECAST_RATIOS)
NORMALS = {RAIN_GRID: RAIN_NORMALS, FORECAST_GRID: FORECAST_NORMALS}


def build_area_climate(
    inputs: Inputs,
    areas: DataFrame,
    region: Region,
    period: Period | None,
    weighting: WeightingRule = cover_weights,
) -> AreaClimate:
    """Build an ``AreaClimate``, materializing the shapes so that a job reusing them parses them only once."""
    return AreaClimate(
        inputs, materialize(shapes_with_listings(areas, region)), period, weighting
    )


def _replace_area_rows(
    txn: Transaction, table: Table, df: DataFrame, shapes: DataFrame
) -> None:
    """Replace all of the table's rows for the areas in ``shapes`` with their rows in ``df``."""
    shapes = add_bucket_column(shapes.select(*SHAPE_KEY))
    txn.upsert(table, df.join(shapes, "aoi_id"), scope=shapes)


def _with_skip_reasons(climate: AreaClimate, grids: Sequence[str]) -> DataFrame:
    """Return the listed shapes with the ``reason`` a baseline is missing from their properties, or null."""
    shapes = climate.listed
    for grid, zones in zip(grids, climate.zones(*grids)):
        shapes = shapes.join(
            zones.members.withColumnRenamed("zone_id", grid), "aoi_id", "left"
        )
    skip_conditions = {
        "geometry": F.col("kind") != "polygon",
        "no_cells": any_of(map(F.isnull, grids)),
    }
    return shapes.select(
        *SHAPE_KEY,
        first_matching_name(skip_conditions | {OVERSIZED: F.col(OVERSIZED)}).alias(
            "reason"
        ),
    )


def _refresh_baselines(
    inputs: Inputs,
    store: Store,
    baselines: Sequence[Baseline],
    region: Region,
    area_ids: AreaSelection,
    period: Period | None = None,
) -> DataFrame:
    """Replace the selected listed areas' baseline rows and properties in one transaction; return their shapes."""
    grids = [
        grid for grid in GRIDS if any(grid in baseline.grids for baseline in baselines)
    ]
    oversized = properties.has_oversized_properties().alias(OVERSIZED)
    shapes = materialize(
        shapes_with_listings(
            load_current_areas(inputs, store, area_ids), region, oversized
        )
    )
    climate = AreaClimate(inputs, shapes, period or BASELINE_YEARS).reduce_grids(grids)
    per_area = _with_skip_reasons(climate, grids)
    period_args = [period] if period else []
    for baseline in baselines:
        per_area = per_area.join(
            baseline.compute(climate, *period_args, then=baseline.gather),
            "aoi_id",
            "left",
        )

    with store.transaction() as txn:
        per_area = txn.stage(add_bucket_column(per_area))
        for baseline in baselines:
            txn.upsert(
                baseline.table,
                per_area.select(*SHAPE_KEY, F.inline(f"{baseline.name}.rows"), BUCKET),
                per_area,
            )
        if has_all_baselines := baselines == BASELINES:
            _replace_area_rows(txn, CELL_WEIGHTS, climate.weights(), per_area)
        names, documents = zip(
            *(
                (baseline.property_name, f"{baseline.name}.document")
                for baseline in baselines
            )
        )
        document_map = F.map_from_arrays(F.lit(list(names)), F.array(*documents)).alias(
            "documents"
        )
        area_jobs.upsert_baseline_properties(
            txn,
            inputs,
            store,
            per_area.select(*SHAPE_KEY, document_map, BUCKET),
            area_ids,
        )
        area_jobs.record_skipped_areas(
            txn, {"baselines" if has_all_baselines else baselines[0].name: per_area}
        )
    return climate.listed


def _find_missing_shapes(store: Store, table: Table, shapes: DataFrame) -> DataFrame:
    return (
        shapes.join(store.read(table), SHAPE_KEY, "anti")
        if store.has(table)
        else shapes
    )


def _backfill_missing_normals(
    store: Store, climate: AreaClimate, grids: Sequence[str]
) -> None:
    with store.transaction() as txn:
        for normals in map(NORMALS.get, grids):
            _replace_area_rows(
                txn,
                normals.table,
                normals.compute(climate),
                _find_missing_shapes(store, normals.table, climate.listed),
            )


def prepare_climate_for_scoring(
    inputs: Inputs,
    store: Store,
    areas: DataFrame,
    region: Region,
    period: Period,
    weighting: WeightingRule = cover_weights,
    grids: Sequence[str] = GRIDS,
) -> AreaClimate:
    """Aggregate the grids for the areas and period, and backfill any climatologies missing for their shapes.

    The first run reads the baseline years in the same pass. Later runs read them only for new or changed shapes.
    """
    is_first_run = not all(store.has(NORMALS[grid].table) for grid in grids)
    period = period.spanning(BASELINE_YEARS) if is_first_run else period
    climate = build_area_climate(inputs, areas, region, period, weighting).reduce_grids(
        grids
    )
    if is_first_run:
        _backfill_missing_normals(store, climate, grids)
        return climate
    missing_per_grid = (
        _find_missing_shapes(store, NORMALS[grid].table, climate.listed).join(
            climate.weights([grid]), "aoi_id", "semi"
        )
        for grid in grids
    )
    missing_shapes = materialize(
        climate.shapes.join(reduce(DataFrame.union, missing_per_grid), "aoi_id", "semi")
    )
    if not missing_shapes.isEmpty():
        history = AreaClimate(
            inputs,
            missing_shapes,
            BASELINE_YEARS,
            precomputed_weighting(climate.weights(grids)),
        )
        _backfill_missing_normals(store, history.reduce_grids(grids), grids)
    return climate


def join_months_with_normals(store: Store, climate: AreaClimate) -> DataFrame:
    """Join the areas' monthly rain and forecasts with their stored climatologies."""
    normals = RAIN_NORMALS.read(store), FORECAST_NORMALS.read(store)
    return spi.build_scoring_inputs(
        climate.rain_months(), climate.forecast_months(), *normals
    )


def make_cached_weighting(store: Store) -> WeightingRule:
    """Return a weighting rule that reuses stored weights and computes them only for shapes that have none."""

    def get_or_compute_weights(shapes: DataFrame, grid_cells: DataFrame) -> DataFrame:
        computed = cover_weights(
            _find_missing_shapes(store, CELL_WEIGHTS, shapes), grid_cells
        )
        return (
            store.read(CELL_WEIGHTS)
            .join(shapes, SHAPE_KEY, "semi")
            .select(*computed.columns)
            .union(computed)
        )

    return get_or_compute_weights


def store_cell_weights(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    area_ids: AreaSelection = None,
) -> DataFrame:
    """Store the listed areas' cell coverage weights for rain runs to reuse; return the table."""
    listed_areas = materialize(
        filter_listed_areas(
            shapes_with_listings(load_current_areas(inputs, store, area_ids), region)
        )
    )
    with store.transaction() as txn:
        _replace_area_rows(
            txn,
            CELL_WEIGHTS,
            cover_weights(listed_areas, inputs.read("grid_cells")),
            listed_areas,
        )
    return store.read(CELL_WEIGHTS).drop("shape_hash", BUCKET)


def store_rain_normals(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    period: Period = RAIN_BASELINE,
    area_ids: AreaSelection = None,
) -> DataFrame:
    """Store the listed areas' monthly rain statistics over a baseline period; return the table."""
    _refresh_baselines(inputs, store, [RAIN_NORMALS], region, area_ids, period)
    return RAIN_NORMALS.read(store)


def store_forecast_normals(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    period: Period = FORECAST_BASELINE,
    area_ids: AreaSelection = None,
) -> DataFrame:
    """Store the listed areas' forecast statistics over a baseline period; return the table."""
    _refresh_baselines(inputs, store, [FORECAST_NORMALS], region, area_ids, period)
    return FORECAST_NORMALS.read(store)


def store_forecast_ratios(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    period: Period = RAIN_BASELINE,
    area_ids: AreaSelection = None,
) -> DataFrame:
    """Store the listed areas' ratio of observed to forecast rain over a period; return the table."""
    _refresh_baselines(inputs, store, [FORECAST_RATIOS], region, area_ids, period)
    return FORECAST_RATIOS.read(store)


def refresh_baselines(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    area_ids: AreaSelection = None,
) -> DataFrame:
    """Store weights and all three baselines in one pass over each grid; return the flattened area properties."""
    listed_areas = _refresh_baselines(inputs, store, BASELINES, region, area_ids)
    return properties.flatten_properties(
        store.read(area_jobs.AREAS).join(listed_areas, "aoi_id", "semi")
    )


def refresh_uploaded_areas(
    inputs: Inputs, store: Store, region: Region = SOUTHERN_AFRICA
) -> DataFrame:
    """Merge the uploads and compute baselines for their shapes; return the uploaded areas' baselines.

    Other areas, and uploaded shapes that already have all their baselines, are not recomputed or modified.
    """
    area_jobs.merge_uploads(inputs, store)
    applied_features = store.read(area_jobs.APPLIED_FEATURES)
    uploaded_areas = materialize(load_current_areas(inputs, store, applied_features))
    pending_shapes = uploaded_areas.select("aoi_id", shape_hash())
    if store.has(area_jobs.BASELINE_PROPERTIES):
        complete_shapes = store.read(area_jobs.BASELINE_PROPERTIES).where(
            F.size("documents") == len(BASELINES)
        )
        pending_shapes = materialize(
            pending_shapes.join(complete_shapes, SHAPE_KEY, "anti")
        )
    _refresh_baselines(inputs, store, BASELINES, region, pending_shapes)

    stat_columns = "tp_mean", "tp_std"
    rain = RAIN_NORMALS.read(store).selectExpr(
        "aoi_id", "'rain'", "month_no", "0", *stat_columns
    )
    forecasts = FORECAST_NORMALS.read(store).selectExpr(
        "aoi_id", "'forecast'", "init_month", "month_rank", *stat_columns
    )
    ratios = FORECAST_RATIOS.read(store).selectExpr(
        "aoi_id", "'ratio'", "0", "0", "ratio", "NULL"
    )
    key_columns = ["baseline", "month_no", "month_rank"]
    value_columns = ["amount", "spread"]
    listed_areas = applied_features.join(
        filter_listed_areas(shapes_with_listings(uploaded_areas, region)),
        "aoi_id",
        "semi",
    )
    combined = (
        rain.union(forecasts)
        .union(ratios)
        .toDF("aoi_id", *key_columns, *value_columns)
        .join(listed_areas, "aoi_id")
    )
    return combined.select("area_key", *key_columns, uploads.outcome(), *value_columns)

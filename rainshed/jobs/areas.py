"""Maintain the area table: ingest uploaded features and plan campaigns over the listed areas.

The input table remains the source of truth for areas. The store holds two overlays on it: applied features and
baseline properties. The merged ``AREAS`` table is for downstream consumers only, so no job reads a stale copy.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainshed.functions.dates import Period
from rainshed.operators import properties, uploads
from rainshed.operators.areas import (
    SOUTHERN_AFRICA,
    Region,
    filter_listed_areas,
    shapes_with_listings,
)
from rainshed.operators.numbering import with_global_row_number
from rainshed.operators.requests import RAIN_FLOW
from rainshed.operators.shapes import SHAPE_KEY, shape_hash
from rainshed.operators.spi import SCORED_PERIOD
from rainshed.sources.geojson import area_features
from rainshed.sources.inputs import SCHEMAS, Inputs
from rainshed.sources.store import Store, Table, Transaction

# Partition column for per-area tables, so updating one area rewrites only one bucket.
BUCKET = "area_bucket"
N_BUCKETS = 256

AREAS = Table("areas", key=("aoi_id",), partition_by=(BUCKET,))
BASELINE_PROPERTIES = Table(
    "baseline_properties", key=("aoi_id",), partition_by=(BUCKET,)
)
APPLIED_FEATURES = Table("applied_features", key=("area_key",))
VALID_FEATURES = Table("valid_features", key=("upload_id", "feature_no"))
REJECTED_FEATURES = Table("rejected_features", key=("upload_id", "feature_no"))
SKIPPED_AREAS = Table("skipped_areas", key=("job", "aoi_id"), partition_by=("job",))
AREA_FEATURES = Table("area_features", file_format="text")
CAMPAIGN_LIST = Table("campaign_list")
CAMPAIGN_REQUESTS = Table("campaign_requests")

# Default number of completed areas to skip when resuming a campaign.
CAMPAIGN_COMPLETED_AREAS = 1_000

# A collection of area ids, a DataFrame with an aoi_id column, or None for all areas.
AreaSelection = Collection[int] | DataFrame | None


def add_bucket_column(df: DataFrame) -> DataFrame:
    """Add the bucket column. Blocks of 256 consecutive ids share a bucket, co-locating areas added together."""
    return df.withColumn(BUCKET, F.pmod(F.shiftright("aoi_id", 8), N_BUCKETS))


def _filter_by_area_ids(areas: DataFrame, area_ids: AreaSelection) -> DataFrame:
    if isinstance(area_ids, DataFrame):
        return areas.join(area_ids.select("aoi_id").distinct(), "aoi_id")
    return (
        areas if area_ids is None else areas.where(F.col("aoi_id").isin(list(area_ids)))
    )


def load_current_areas(
    inputs: Inputs, store: Store, area_ids: AreaSelection = None
) -> DataFrame:
    """Load the current input areas with uploaded features applied, optionally filtered by id."""
    areas = inputs.read("areas")
    if store.has(APPLIED_FEATURES):
        areas = uploads.upsert_features(areas, store.read(APPLIED_FEATURES))
    return _filter_by_area_ids(areas, area_ids)


def with_baselines(
    store: Store, areas: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Add the baselines for each area's current shape to its properties. ``updates`` override stored baselines."""
    overlay = updates
    if store.has(BASELINE_PROPERTIES):
        stored = store.read(BASELINE_PROPERTIES)
        overlay = (
            stored
            if updates is None
            else stored.join(updates, "aoi_id", "anti").unionByName(updates)
        )
    if overlay is None:
        return areas
    joined = areas.select("*", shape_hash()).join(
        overlay.select(*SHAPE_KEY, "documents"), SHAPE_KEY, "left"
    )
    return properties.with_documents(joined).select(*areas.columns)


def _publish_areas(
    txn: Transaction, store: Store, areas: DataFrame, changed_ids: AreaSelection
) -> None:
    if changed_ids is None or not store.has(AREAS):
        txn.overwrite(AREAS, add_bucket_column(areas))
    else:
        txn.upsert(
            AREAS, txn.stage(add_bucket_column(_filter_by_area_ids(areas, changed_ids)))
        )


def upsert_baseline_properties(
    txn: Transaction,
    inputs: Inputs,
    store: Store,
    updates: DataFrame,
    area_ids: AreaSelection,
) -> None:
    """Upsert baseline ``documents`` by name, retaining other entries for unchanged shapes, and publish the areas."""
    existing = txn.stored_near(BASELINE_PROPERTIES, updates).select(
        *SHAPE_KEY, F.col("documents").alias("earlier")
    )
    retained = F.map_filter(
        "earlier", lambda name, _: ~F.map_contains_key("documents", name)
    )
    documents = F.coalesce(F.map_concat(retained, "documents"), "documents")
    merged = txn.stage(
        updates.join(existing, SHAPE_KEY, "left")
        .withColumn("documents", documents)
        .drop("earlier")
    )
    txn.upsert(BASELINE_PROPERTIES, merged)
    _publish_areas(
        txn,
        store,
        with_baselines(store, load_current_areas(inputs, store), merged),
        area_ids,
    )


def record_skipped_areas(
    txn: Transaction, reasons_by_job: Mapping[str, DataFrame]
) -> None:
    """Record the areas each job skipped. Areas whose ``reason`` is now null are removed from that job's list."""
    job_dfs = (
        reasons.select(F.lit(job).alias("job"), "aoi_id", "reason")
        for job, reasons in reasons_by_job.items()
    )
    evaluated_areas = reduce(DataFrame.union, job_dfs)
    txn.upsert(
        SKIPPED_AREAS,
        evaluated_areas.where("reason IS NOT NULL"),
        scope=evaluated_areas,
    )


def _quarantine_invalid_features(txn: Transaction, features: DataFrame) -> None:
    columns = [
        "upload_id",
        "feature_no",
        "received_at",
        "reason",
        "feature_id",
        "rejected_text",
    ]
    txn.upsert(
        REJECTED_FEATURES,
        features.where("reason != 'ok'").select(*columns),
        scope=features,
    )


def validate_uploads(inputs: Inputs, store: Store) -> DataFrame:
    """Store valid uploaded features, quarantine the rest, and return each feature's validation result."""
    with store.transaction() as txn:
        validated = txn.stage(uploads.check_uploads(inputs.read("area_uploads")))
        txn.upsert(
            VALID_FEATURES, validated.where("reason = 'ok'").drop("rejected_text")
        )
        _quarantine_invalid_features(txn, validated)
    result_cols = ["upload_id", "feature_no", "reason", "feature_id"]
    return (
        store.read(VALID_FEATURES)
        .select(*result_cols)
        .union(store.read(REJECTED_FEATURES).select(*result_cols))
    )


def merge_uploads(inputs: Inputs, store: Store) -> DataFrame:
    """Upsert uploaded features into the area table and return each area's merge outcome.

    New areas get descending negative ids, which the area service never assigns. They can be
    updated by id once they are in the input table. The feature applied to each area is persisted,
    so out-of-order and duplicate uploads are safe.
    """
    with store.transaction() as txn:
        areas = load_current_areas(inputs, store)
        validated = txn.stage(uploads.check_uploads(inputs.read("area_uploads")))
        matched = txn.stage(uploads.match_features(validated, inputs.read("areas")))
        latest_features = txn.stage(
            uploads.select_latest_features(
                matched, txn.stored_near(APPLIED_FEATURES, matched)
            )
        )
        min_id = areas.selectExpr("least(min(aoi_id), 0L)").first()[0]
        inserts = with_global_row_number(
            latest_features.where("aoi_id IS NULL"),
            ["upload_id", "feature_no"],
            "position",
        )
        upserts = latest_features.where("aoi_id IS NOT NULL").unionByName(
            inserts.withColumn("aoi_id", min_id - F.col("position")).drop("position")
        )
        txn.upsert(APPLIED_FEATURES, upserts)
        _publish_areas(
            txn,
            store,
            with_baselines(store, uploads.upsert_features(areas, upserts)),
            upserts,
        )
        _quarantine_invalid_features(txn, matched)
    return uploads.build_merge_report(
        load_current_areas(inputs, store), store.read(APPLIED_FEATURES)
    )


def export_areas(inputs: Inputs, store: Store) -> DataFrame:
    """Export and return the areas as newline-delimited GeoJSON features, with baselines in their properties."""
    with store.transaction() as txn:
        txn.overwrite(
            AREA_FEATURES,
            area_features(with_baselines(store, load_current_areas(inputs, store))),
        )
    return store.read(AREA_FEATURES)


def plan_campaign(
    inputs: Inputs,
    store: Store,
    skip: int = CAMPAIGN_COMPLETED_AREAS,
    region: Region = SOUTHERN_AFRICA,
    period: Period = SCORED_PERIOD,
) -> DataFrame:
    """List the areas eligible for the rain job and create run requests for all but the first ``skip``.

    The numbered list is persisted once and reused after a restart, so positions stay stable as
    areas are added or removed. The requests use the run_requests table schema.
    """
    if not store.has(CAMPAIGN_LIST):
        listed_ids = filter_listed_areas(
            shapes_with_listings(load_current_areas(inputs, store), region)
        ).select("aoi_id")
        with store.transaction() as txn:
            txn.overwrite(
                CAMPAIGN_LIST,
                with_global_row_number(
                    txn.stage(listed_ids), ["aoi_id"], "list_position"
                ),
            )
    worklist = store.read(CAMPAIGN_LIST).withColumns(
        {
            "run_name": F.col("aoi_id").cast("string"),
            "first_date": F.lit(period.first),
            "last_date": F.lit(period.last),
            "to_run": F.col("list_position") > skip,
        }
    )
    requests = worklist.where("to_run").select(
        F.col("list_position").alias("run_id"),
        F.lit(RAIN_FLOW).alias("flow_name"),
        F.current_timestamp().alias("requested_at"),
        "aoi_id",
        F.col("first_date").cast("string").alias("start_date"),
        F.col("last_date").cast("string").alias("end_date"),
    )
    with store.transaction() as txn:
        txn.overwrite(
            CAMPAIGN_REQUESTS, requests.to(StructType.fromDDL(SCHEMAS["run_requests"]))
        )
    return worklist

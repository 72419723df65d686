"""Validate uploaded GeoJSON feature collections and upsert them into the areas table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions import documents as doc
from rainshed.functions.columns import (
    add_columns_without_inlining,
    first_matching_name,
    first_failed_check,
)
from rainshed.functions.geometry import bounding_box
from rainshed.functions.numbers import coalesce_zero
from rainshed.operators.shapes import with_coordinates
from rainshed.operators.skew import salted_left_join

# Sort key for picking the latest feature when several target the same area.
_PRECEDENCE = ["received_at", "upload_id", "feature_no"]
AREA_FIELDS = ["labels", "geometry", "properties"]


def _has_type(geojson: Column, expected_type: str) -> Column:
    """Check that an object is non-null and its type member is either absent or ``expected_type``."""
    return geojson.isNotNull() & (
        geojson["type"].isNull() | (doc.as_string(geojson["type"]) == expected_type)
    )


def _explode_features(area_uploads: DataFrame) -> DataFrame:
    """Explode each distinct upload to one row per ``feature``, or one row with feature_no 0 if it has none."""
    document = F.col("document")
    features = F.col("features")
    collections = add_columns_without_inlining(
        area_uploads.distinct(),
        document=doc.parse_strict(
            F.col("body"), "struct<type: variant, features: array<variant>>"
        ),
        features=F.when(_has_type(document, "FeatureCollection"), document["features"]),
    )
    verbatim = doc.parse_verbatim(F.col("body"), "struct<features: array<variant>>")[
        "features"
    ]
    pairs = F.arrays_zip(
        features.alias("feature"), F.coalesce(verbatim, features).alias("verbatim")
    )
    exploded = collections.select(
        "upload_id",
        "received_at",
        features.isNotNull().alias("is_collection"),
        F.when(features.isNull(), F.col("body")).alias("bad_body"),
        F.posexplode_outer(pairs).alias("position", "pair"),
    )
    return exploded.select(
        "*", "pair.*", coalesce_zero(F.col("position") + 1).alias("feature_no")
    )


def _first_validation_error(feature: Column) -> Column:
    bbox = doc.as_array(feature["bbox"])
    required = {
        doc.OVERSIZED: F.isnull("bad_body") | ~doc.exceeds_limits(F.col("bad_body")),
        "collection": F.col("is_collection"),
        "type": _has_type(feature, "Feature"),
        "geometry": F.isnotnull("form")
        & doc.as_string(doc.member(feature["geometry"], "type")).isNotNull(),
    }
    optional = {
        "properties": doc.is_object(feature["properties"]),
        "id": F.isnotnull("id_text"),
        "bbox": (F.size(bbox) == 4)
        & F.forall(bbox, lambda coord: doc.as_number(coord).isNotNull()),
        "labels": doc.as_strings(feature["labels"]).isNotNull(),
    }
    return first_failed_check(
        required
        | {
            name: doc.is_missing_or_null(feature[name]) | check
            for name, check in optional.items()
        }
    )


def check_uploads(area_uploads: DataFrame) -> DataFrame:
    """Return one row per feature, numbered from 1, with ``reason`` set to 'ok' or the first failed check.

    An invalid body yields one row with feature_no 0, and an empty collection one row with a null reason.
    Valid features include feature_id, box and the area fields; rejected features include their raw text.
    """
    feature = F.col("sent")
    is_valid = F.col("reason") == "ok"
    feature_schema = doc.build_object_schema("type", "id", "bbox", *AREA_FIELDS)
    features = add_columns_without_inlining(
        _explode_features(area_uploads), sent=F.col("feature").try_cast(feature_schema)
    )
    is_empty_collection = F.col("is_collection") & (F.col("feature_no") == 0)
    validated = add_columns_without_inlining(
        with_coordinates(features, doc.member(feature["geometry"], "coordinates")),
        id_text=F.coalesce(
            doc.as_string(feature["id"]), doc.as_integer_text(feature["id"])
        ),
        reason=F.when(~is_empty_collection, _first_validation_error(feature)),
    )

    def get_raw_json(name: str) -> Column:
        return F.coalesce(
            doc.verbatim_text(doc.member(F.col("verbatim"), name)),
            F.to_json(feature[name]),
        )

    feature_columns = {
        "feature_id": F.col("id_text"),
        "box": bounding_box(F.col("polygons")),
        "labels": doc.as_strings(feature["labels"]),
        "geometry": get_raw_json("geometry"),
        "properties": F.when(
            ~doc.is_missing_or_null(feature["properties"]), get_raw_json("properties")
        ),
    }
    return validated.select(
        "upload_id",
        "received_at",
        "feature_no",
        "reason",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in feature_columns.items()
        ),
        F.when(
            ~is_valid, F.coalesce(doc.verbatim_text(F.col("verbatim")), "bad_body")
        ).alias("rejected_text"),
    )


def collection_bounds(validated: DataFrame) -> DataFrame:
    """Return each valid collection's feature counts, first feature id and the bounding box of its valid features."""
    return (
        validated.where("feature_no > 0 OR reason IS NULL")
        .groupBy("upload_id")
        .agg(
            F.max("feature_no").alias("n_features"),
            F.count_if(F.col("reason") == "ok").cast("int").alias("n_valid"),
            F.max(F.when(F.col("feature_no") == 1, F.col("feature_id"))).alias(
                "first_id"
            ),
            F.min("box.xmin").alias("xmin"),
            F.min("box.ymin").alias("ymin"),
            F.max("box.xmax").alias("xmax"),
            F.max("box.ymax").alias("ymax"),
        )
    )


def match_features(validated: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``area_key`` that each valid feature updates or inserts; unmatched ids get the reason 'unknown_id'."""
    existing_ids = areas.select(
        "aoi_id", F.col("aoi_id").cast("string").alias("feature_id")
    )
    is_unknown = F.isnotnull("feature_id") & F.isnull("aoi_id")
    return (
        salted_left_join(
            validated.where("reason IS NOT NULL"),
            existing_ids,
            "feature_id",
            row_id="upload_id",
        )
        .withColumn(
            "reason", F.when(is_unknown, "unknown_id").otherwise(F.col("reason"))
        )
        .withColumn(
            "area_key",
            F.coalesce("feature_id", F.concat_ws(":", "upload_id", "feature_no")),
        )
    )


def select_latest_features(matched: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest valid feature per area key, if it is newer than any already ``applied``."""
    rank = F.struct(*_PRECEDENCE)
    applied_rank = F.col("applied_rank")
    return (
        matched.where("reason = 'ok'")
        .groupBy("area_key", "aoi_id")
        .agg(F.max_by(F.struct(*_PRECEDENCE, *AREA_FIELDS), rank).alias("winner"))
        .select("area_key", "aoi_id", "winner.*")
        .join(
            applied.select("area_key", rank.alias("applied_rank")), "area_key", "left"
        )
        .where(applied_rank.isNull() | (rank > applied_rank))
        .drop("applied_rank")
    )


def outcome() -> Column:
    """Return the merge outcome: 'updated' or 'inserted' for rows with an ``area_key``, otherwise 'kept'."""
    area_key = F.col("area_key")
    outcomes = {
        "kept": area_key.isNull(),
        "updated": area_key == F.col("aoi_id").cast("string"),
    }
    return first_matching_name(outcomes, otherwise="inserted").alias("outcome")


def upsert_features(areas: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Upsert the latest features into the areas table, preserving drainage links.

    Updates to areas that no longer exist are ignored, as are inserts whose id is already in the table.
    """
    is_update = outcome() == "updated"
    updates, inserts = (
        latest_features.where(condition).select("aoi_id", *AREA_FIELDS)
        for condition in (is_update, ~is_update)
    )
    return (
        areas.join(updates, "aoi_id", "anti")
        .unionByName(updates.join(areas.select("aoi_id", "drains_to"), "aoi_id"))
        .unionByName(inserts.join(areas, "aoi_id", "anti"), allowMissingColumns=True)
    )


def build_merge_report(areas: DataFrame, applied: DataFrame) -> DataFrame:
    """Report each area's merge outcome, source feature, label count and name."""
    return areas.join(applied.drop(*AREA_FIELDS), "aoi_id", "left").select(
        F.coalesce("area_key", F.col("aoi_id").cast("string")).alias("area_key"),
        outcome(),
        "upload_id",
        "feature_no",
        F.array_size("labels").alias("n_labels"),
        doc.as_string(
            doc.parse_strict(F.col("properties"), doc.build_object_schema("name"))[
                "name"
            ]
        ).alias("area_name"),
    )

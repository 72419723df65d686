"""Validate posted event batches and merge them into the event store's views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions import documents as doc
from rainshed.functions.columns import (
    add_columns_without_inlining,
    first_failed_check,
    let,
)
from rainshed.functions.dates import iso_date
from rainshed.functions.numbers import coalesce_zero
from rainshed.operators.events import MAIN_VALUE_KEYS

# HyperLogLog sketches with 2**14 registers estimate distinct counts to within about 0.8 percent.
SKETCH_BITS = 14
# The latest post takes precedence; post_id and event_no are tie-breakers.
POSTING_ORDER = ("posted_at", "post_id", "event_no")
# Event fields, in validation order.
EVENT_FIELDS = ("labels", "aoi_id", "datetime", "keyed_values")


def _parse_event(sent: Column) -> Column:
    """Normalize an event, setting fields that violate the schema to null. Return null if it is not an object."""
    single_label = let(
        doc.as_string(sent["labels"]),
        lambda text: F.when(text.isNotNull(), F.array(text)),
    )
    id_from_string = let(
        doc.as_string(sent["aoi_id"]),
        lambda text: F.when(~text.rlike("[^0-9]"), text.try_cast("bigint")),
    )
    normalized = F.struct(
        F.coalesce(doc.as_strings(sent["labels"]), single_label).alias("labels"),
        F.coalesce(doc.as_integer(sent["aoi_id"]), id_from_string).alias("aoi_id"),
        let(doc.as_string(sent["datetime"]), iso_date).alias("datetime"),
        F.when(doc.is_object(sent["keyed_values"]), sent["keyed_values"]).alias(
            "keyed_values"
        ),
    )
    return F.when(sent.isNotNull(), normalized)


def _first_validation_error(event: Column) -> Column:
    return first_failed_check(
        {
            "event": event.isNotNull(),
            **{name: event[name].isNotNull() for name in EVENT_FIELDS},
        }
    )


def _fields(event: Column) -> list[Column]:
    keyed_values = event["keyed_values"]
    return [
        event["labels"].alias("labels"),
        event["aoi_id"].alias("aoi_id"),
        event["datetime"].alias("event_date"),
        F.coalesce(
            *(doc.as_number(doc.member(keyed_values, key)) for key in MAIN_VALUE_KEYS)
        ).alias("amount"),
    ]


def validate_posts(posts: DataFrame) -> DataFrame:
    """Validate distinct posts, adding status, first_fault, n_events, n_invalid, ``events`` and ``value_texts``.

    Each post is validated within a single row, so accepting or rejecting its events atomically needs no shuffle.
    """
    raw_events = doc.parse_strict(
        F.col("body"), f"array<{doc.build_object_schema(*EVENT_FIELDS)}>"
    )
    validated_posts = add_columns_without_inlining(
        posts,
        events=F.transform(raw_events, _parse_event),
        faults=F.array_remove(F.transform("events", _first_validation_error), "ok"),
    )
    verbatim_events = doc.parse_verbatim(
        F.col("body"), f"array<{doc.build_object_schema('keyed_values')}>"
    )
    value_texts = F.when(
        F.array_size("faults") == 0,
        F.transform(verbatim_events["keyed_values"], doc.verbatim_text),
    )
    body_error = F.when(doc.exceeds_limits(F.col("body")), doc.OVERSIZED).otherwise(
        "body"
    )
    return validated_posts.select(
        *posts.columns,
        "events",
        F.coalesce(value_texts, F.array()).alias("value_texts"),
        F.when(F.array_size("faults") == 0, "created")
        .otherwise("rejected")
        .alias("status"),
        F.when(F.isnull("events"), body_error)
        .otherwise(F.get("faults", 0))
        .alias("first_fault"),
        coalesce_zero(F.array_size("events")).cast("bigint").alias("n_events"),
        coalesce_zero(F.array_size("faults")).cast("bigint").alias("n_invalid"),
    )


def explode_validated_events(validated_posts: DataFrame) -> DataFrame:
    """Return one row per event with its validation ``reason``. An invalid body yields one row with event_no 0."""
    event = F.col("event")
    position = F.col("position")
    return (
        validated_posts.where("events IS NULL OR n_events > 0")
        .select(
            "post_id",
            "first_fault",
            F.posexplode_outer("events").alias("position", "event"),
        )
        .withColumn(
            "reason",
            F.when(position.isNull(), F.col("first_fault")).otherwise(
                _first_validation_error(event)
            ),
        )
        .withColumn("event", F.when(F.col("reason") == "ok", event))
        .select(
            "post_id",
            coalesce_zero(position + 1).alias("event_no"),
            "reason",
            *_fields(event),
        )
    )


def accepted_events(validated_posts: DataFrame) -> DataFrame:
    """Return the events from posts that passed validation, preserving their original ``keyed_values``."""
    event = F.col("sent.events")
    keyed_values = F.coalesce(
        "sent.value_texts", F.to_json(event["keyed_values"])
    ).alias("keyed_values")
    return (
        validated_posts.where("status = 'created'")
        .select(
            "post_id",
            "posted_at",
            F.posexplode(F.arrays_zip("events", "value_texts")).alias(
                "position", "sent"
            ),
        )
        .select(
            "post_id",
            "posted_at",
            (F.col("position") + 1).alias("event_no"),
            *_fields(event),
            keyed_values,
        )
    )


def explode_labels(events: DataFrame) -> DataFrame:
    """Return one row per event and distinct label, with ``n_events`` set to 1 for later aggregation."""
    labelled_events = events.withColumn(
        "label", F.explode(F.array_distinct("labels"))
    ).drop("labels")
    return labelled_events.withColumn("n_events", F.lit(1).cast("bigint"))


def keep_latest_per_key(
    events: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_columns``, with ``n_events`` summed over the key's rows.

    The output has the same columns as the input, so stored results and new events can be merged in any order.
    """
    value_columns = [
        column for column in events.columns if column not in (*key_columns, "n_events")
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_columns))
    aggregated = events.groupBy(*key_columns).agg(
        latest.alias("newest"), F.sum("n_events").alias("n_events")
    )
    return aggregated.select(*key_columns, "newest.*", "n_events")


def estimate_coverage(labelled_events: DataFrame) -> DataFrame:
    """Count events and estimate distinct areas and area-days per label, by year and across 'all' years.

    The overall estimates merge the yearly sketches to avoid rescanning the events.
    """
    yearly_sketches = labelled_events.groupBy(
        "label", F.year("event_date").alias("event_year")
    ).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("aoi_id", SKETCH_BITS).alias("areas"),
        F.hll_sketch_agg(F.xxhash64("aoi_id", "event_date"), SKETCH_BITS).alias(
            "area_days"
        ),
    )
    return (
        yearly_sketches.withColumn(
            "period_name",
            F.explode(F.array(F.format_string("%04d", "event_year"), F.lit("all"))),
        )
        .groupBy("label", "period_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("n_areas"),
            F.hll_sketch_estimate(F.hll_union_agg("area_days")).alias("n_area_days"),
        )
    )

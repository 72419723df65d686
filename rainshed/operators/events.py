"""The common event schema used to publish all products: labels, aoi_id, datetime and keyed_values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import select_by_key
from rainshed.functions.numbers import finite
from rainshed.operators.spi import LEADS

# Event labels for the four products.
RAIN_LABEL = "total_precipitation"
VEGETATION_LABEL = "ndvi"
MOISTURE_LABEL = "soil_moisture"
WATER_LABEL = "water_extents"
# JSON keys for a rain event's observed, blended and forecast scores.
OBSERVED_KEY = "CHIRPS_SPI_actual"
BLENDED_KEY = "MIXED_SPI"
FORECAST_KEY = "FORECAST_SPI"
# Keys that can hold an event's main value, in order of precedence.
MAIN_VALUE_KEYS = ("mean_value", "water_pixels", OBSERVED_KEY)


def _column_or_null(events: DataFrame, name: str, data_type: str) -> Column:
    return (
        F.col(name)
        if name in events.columns
        else F.lit(None).cast(data_type).alias(name)
    )


def with_rain_values(events: DataFrame) -> DataFrame:
    """Add label and keyed_values to rain events, omitting null scores."""
    leads = F.struct(
        *(F.col(column).alias(str(lead_no)) for lead_no, column in LEADS.items())
    )
    scores = F.struct(
        F.col("observed").alias(OBSERVED_KEY),
        F.col("blended").alias(BLENDED_KEY),
        F.when(F.coalesce(*LEADS.values()).isNotNull(), leads).alias(FORECAST_KEY),
    )
    keyed_values = F.to_json(scores, {"ignoreNullFields": "true"})
    return events.withColumns(
        {"label": F.lit(RAIN_LABEL), "keyed_values": keyed_values}
    )


def extract_scores(keyed_values: Column) -> dict[str, Column]:
    """Parse a rain event's keyed_values into score expressions keyed by column name."""
    schema = f"{OBSERVED_KEY} double, {BLENDED_KEY} double, {FORECAST_KEY} map<string, double>"
    parsed = F.from_json(keyed_values, schema)
    leads = {
        column: parsed[FORECAST_KEY][str(lead_no)] for lead_no, column in LEADS.items()
    }
    return {"observed": parsed[OBSERVED_KEY], "blended": parsed[BLENDED_KEY], **leads}


def with_scene_values(events: DataFrame, value_col: str) -> DataFrame:
    """Add keyed_values to vegetation, soil and water events, reading the value from ``value_col``."""
    constellation = _column_or_null(events, "constellation", "string")
    mean_value = finite(F.col(value_col)).alias("mean_value")
    structs_by_label = {
        VEGETATION_LABEL: F.struct(mean_value, constellation),
        MOISTURE_LABEL: F.struct(mean_value),
        WATER_LABEL: F.struct(
            F.col(value_col).try_cast("bigint").alias("water_pixels"), constellation
        ),
    }
    json_by_label = {
        label: F.to_json(values, {"ignoreNullFields": "false"})
        for label, values in structs_by_label.items()
    }
    return events.withColumn(
        "keyed_values", select_by_key(F.col("label"), json_by_label)
    )


def to_event_records(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Project events with keyed_values onto the event table schema. scene_id distinguishes same-day events."""
    return events.select(
        F.array("label").alias("labels"),
        "aoi_id",
        F.col("event_date").alias("datetime"),
        "keyed_values",
        _column_or_null(events, "scene_id", "bigint"),
        "label",
        F.year("event_date").alias("event_year"),
        *extra_cols,
    )


def to_feed_documents(records: DataFrame) -> DataFrame:
    """Serialize each stored event as JSON in a ``value`` column, keeping its label."""
    template = '{"labels":%s,"aoi_id":%s,"datetime":"%s","keyed_values":%s}'
    document = F.format_string(
        template,
        F.to_json("labels"),
        "aoi_id",
        F.col("datetime").cast("string"),
        "keyed_values",
    )
    return records.select(document.alias("value"), "label")


def summarize_feed(documents: DataFrame) -> DataFrame:
    """Compute event, area and missing-value counts and the range of main values per label and year."""
    value_fields = ", ".join(f"{key}: double" for key in MAIN_VALUE_KEYS)
    event = F.from_json(
        "value", f"aoi_id bigint, datetime date, keyed_values struct<{value_fields}>"
    )
    main_value = F.coalesce(*(f"event.keyed_values.{key}" for key in MAIN_VALUE_KEYS))
    return (
        documents.withColumn("event", event)
        .groupBy("label", F.year("event.datetime").alias("event_year"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("event.aoi_id").alias("n_areas"),
            F.count_if(main_value.isNull()).alias("n_missing"),
            F.min(main_value).alias("min_value"),
            F.max(main_value).alias("max_value"),
        )
    )

"""Read and write baselines as nested documents in each area's free-form JSON properties."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions import documents as doc
from rainshed.functions.columns import (
    add_columns_without_inlining,
    first_matching_name,
    let,
)
from rainshed.functions.numbers import finite
from rainshed.operators.forecast import MONTHS_PER_RUN

# The properties that hold the rain climatology, the forecast climatology and their ratio.
RAIN_PROPERTY, FORECAST_PROPERTY, RATIO_PROPERTY = BASELINE_PROPERTIES = (
    "CHIRPS_SPI",
    "SEAS_SPI",
    "seas2chirps",
)
RAIN_STATISTICS = ("mean", "std", "median", "max", "min")
FORECAST_STATISTICS = ("mean", "std", "min", "max")
_DEEPEST_DOCUMENT = 3


def _parse_properties() -> Column:
    """Parse an area's properties into a map, or return null if they are not a JSON object."""
    return doc.parse_strict(F.col("properties"), "map<string, variant>")


def has_oversized_properties() -> Column:
    """Return whether an area's properties exceed the parser's limits."""
    return _parse_properties().isNull() & doc.exceeds_limits(F.col("properties"))


def _non_null_map(values: Mapping[str, Column]) -> Column:
    """Build a map column, omitting null values."""
    full_map = F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
    return F.map_filter(full_map, lambda _, value: value.isNotNull())


def _map_from_rows(
    rows: Column,
    key_fn: Callable[[Column], Column],
    value_fn: Callable[[Column], Column],
) -> Column:
    """Build a map from an array of rows, omitting null values. Return null if no entries remain."""
    entries = F.transform(
        rows,
        lambda row: F.struct(key_fn(row).alias("key"), value_fn(row).alias("value")),
    )
    non_null_entries = F.filter(entries, lambda entry: entry.value.isNotNull())
    return let(
        non_null_entries,
        lambda items: F.when(F.size(items) > 0, F.map_from_entries(items)),
    )


def _map_by_statistic(
    rows: Column, statistics: Sequence[str], key_fn: Callable[[Column], Column]
) -> Column:
    def build_statistic_map(name: str) -> Column:
        return _map_from_rows(rows, key_fn, lambda row: finite(row[f"tp_{name}"]))

    return _non_null_map({name: build_statistic_map(name) for name in statistics})


def rain_document(rows: Column) -> Column:
    """Serialize an area's climatology rows (at most 12) to JSON, keyed by statistic, then month."""
    return F.to_json(_map_by_statistic(rows, RAIN_STATISTICS, lambda row: row.month_no))


def forecast_document(rows: Column) -> Column:
    """Serialize an area's climatology rows (at most 84) to JSON, keyed by start month, statistic, then rank ('1.0')."""

    def build_month_statistics(month: Column) -> Column:
        month_rows = F.filter(rows, lambda row: row.init_month == month)
        return _map_by_statistic(
            month_rows, FORECAST_STATISTICS, lambda row: row.month_rank.cast("double")
        )

    return F.to_json(
        _map_from_rows(
            F.array_distinct(rows.init_month),
            lambda month: month,
            build_month_statistics,
        )
    )


def ratio_document(rows: Column) -> Column:
    """Serialize an area's single-element array of ratio rows to a JSON number."""
    return finite(rows[0].ratio).cast("string")


def with_documents(areas: DataFrame) -> DataFrame:
    """Upsert each area's ``documents``, if any, into its properties, preserving other values verbatim.

    A null document deletes its property so that no stale content remains. Properties that are not a JSON object
    are treated as empty, and oversized ones are left unchanged.
    """
    documents = F.col("documents")
    raw_properties = F.col("properties")
    members = F.coalesce(
        doc.parse_verbatim(raw_properties, "map<string, variant>"), "members"
    )
    retained_json = doc.verbatim_text(
        F.map_filter(members, lambda name, _: ~F.map_contains_key(documents, name))
    )
    retained_entries = F.when(
        F.isnotnull("members"), F.regexp_replace(retained_json, r"^\{|\}\z", "")
    )
    new_entries = F.transform(
        F.map_entries(documents),
        lambda entry: F.concat(F.lit('"'), entry.key, F.lit('":'), entry.value),
    )
    merged_json = F.concat(
        F.lit("{"),
        F.array_join(
            F.array_remove(F.array_prepend(new_entries, retained_entries), ""), ","
        ),
        F.lit("}"),
    )
    skip_update = documents.isNull() | (
        F.isnull("members") & doc.exceeds_limits(raw_properties)
    )
    parsed = add_columns_without_inlining(
        areas, members=F.when(documents.isNotNull(), _parse_properties())
    )
    return parsed.withColumn(
        "properties", F.when(skip_update, raw_properties).otherwise(merged_json)
    ).drop("documents", "members")


def carried_normals(areas: DataFrame) -> DataFrame:
    """Extract each area's climatologies as ``rain`` and ``forecast`` arrays, each null if its property is missing.

    An entry that is missing or not a JSON number yields a null tp_mean or tp_std.
    """
    months = F.sequence(F.lit(1), F.lit(12))
    ranks = F.sequence(F.lit(1), F.lit(MONTHS_PER_RUN))
    observed, forecast = (
        F.col("sent")[name] for name in (RAIN_PROPERTY, FORECAST_PROPERTY)
    )

    def extract_entry(document: Column, path_template: str, **keys: Column) -> Column:
        paths = {
            name: F.format_string(path_template.format(name), *keys.values())
            for name in ("mean", "std")
        }
        statistics = {
            name: doc.as_number(F.try_variant_get(document, path, "variant"))
            for name, path in paths.items()
        }
        fields = keys | {
            f"tp_{name}": finite(number) for name, number in statistics.items()
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def extract_forecast_entries(month: Column) -> Column:
        return F.transform(
            ranks,
            lambda rank: extract_entry(
                forecast, '$["%d"].{}["%d.0"]', init_month=month, month_rank=rank
            ),
        )

    rain_entries = F.transform(
        months, lambda month: extract_entry(observed, '$.{}["%d"]', month_no=month)
    )
    parsed_properties = doc.parse_strict(
        F.col("properties"), doc.build_object_schema(RAIN_PROPERTY, FORECAST_PROPERTY)
    )
    return add_columns_without_inlining(areas, sent=parsed_properties).select(
        "aoi_id",
        F.when(observed.isNotNull(), rain_entries).alias("rain"),
        F.when(
            forecast.isNotNull(),
            F.flatten(F.transform(months, extract_forecast_entries)),
        ).alias("forecast"),
    )


def check_carried_baselines(
    baselines: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Report each area's first required baseline that is missing or has no complete entry as ``reason``, else null."""
    error_conditions = {}
    for name in required_columns:
        error_conditions[f"{name}_absent"] = F.isnull(name)
        error_conditions[f"{name}_unusable"] = ~F.exists(
            name, lambda entry: (entry.tp_mean + entry.tp_std).isNotNull()
        )
    return baselines.select(
        "aoi_id", first_matching_name(error_conditions).alias("reason")
    )


def flatten_properties(areas: DataFrame) -> DataFrame:
    """Return one row per numeric baseline value, with its path, and one row per non-baseline property."""
    is_baseline = F.col("property").isin(*BASELINE_PROPERTIES)
    value = F.col("value")
    entries = add_columns_without_inlining(areas, members=_parse_properties()).select(
        "aoi_id", F.explode("members").alias("property", "value")
    )
    key_columns = [f"key_{depth}" for depth in range(_DEEPEST_DOCUMENT)]
    for key_column in key_columns:
        nested_entry = F.explode_outer(F.when(is_baseline, doc.as_object(value))).alias(
            key_column, "inner"
        )
        entries = (
            entries.select("*", nested_entry)
            .withColumn("value", F.coalesce("inner", value))
            .drop("inner")
        )
    return (
        add_columns_without_inlining(
            entries, amount=F.when(is_baseline, doc.as_number(value))
        )
        .where(~is_baseline | F.isnotnull("amount"))
        .select(
            "aoi_id",
            "property",
            F.concat_ws("/", *key_columns).alias("entry_path"),
            "amount",
        )
    )

"""Aggregate observed daily grid rainfall into daily and monthly series per area.

Daily values are packed into *stretches*: arrays of up to 12 days, three per month. After aggregation by area,
these are concatenated into *month rows*, in which ``daily`` and ``reported`` have one slot per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import utc_date
from rainshed.functions.numbers import array_sum, finite, has_bit, sum_or_zero
from rainshed.operators.blocks import (
    BLOCK_ID,
    get_block_key_columns,
    join_cells_to_blocks,
    repartition_and_explode_blocks,
)
from rainshed.operators.packing import PackedLayout, slot_bitmask
from rainshed.operators.skew import estimate_num_partitions
from rainshed.operators.zones import Zones

DAY_PACKING = PackedLayout("daily", 12, ("month_start", "days_before"))
MAX_DAYS_PER_MONTH = 31
AREA_MONTH_KEY = ["aoi_id", "month_start"]
# Number of days in a forecast's first month that use observations before forecast values apply.
EARLY_DAYS = 12
# A month closes at 00:00 UTC on this day of the next month.
CLOSING_DAY = 10
MEAN_STRETCH_DAYS = 10
# Target number of stretches for each task to average and assemble into month rows.
STRETCHES_PER_TASK = 250_000
# Zones with more cells than this are aggregated across multiple tasks.
MOST_GATHERED_CELLS = 10_000
CELLS_PER_BLOCK = 4_000


def late_days_bitmask() -> Column:
    """Return an aggregate expression for the bitmask of a stretch's days published after their month closed."""
    return slot_bitmask(
        utc_date(F.col("published_at"))
        >= F.date_add(F.last_day("obs_date"), CLOSING_DAY)
    )


def sum_of_days(
    daily: Column, first_day: Column | int, last_day: Column | int
) -> Column:
    """Sum a month row's rainfall over an inclusive range of days, returning 0 if none has a value."""
    return array_sum(
        F.slice(daily, first_day, F.greatest(F.lit(last_day - first_day + 1), F.lit(0)))
    )


def cell_stretches(
    rain_grid: DataFrame, *carried: str, **aggregates: Column
) -> DataFrame:
    """Pack daily grid values into stretches, with optional extra key columns and aggregates."""
    day_offset = F.day("obs_date") - 1
    slot = day_offset % DAY_PACKING.width
    cell_days = rain_grid.withColumns(
        {
            "month_start": F.date_sub("obs_date", day_offset),
            "days_before": day_offset - slot,
        }
    )
    return DAY_PACKING.pack(
        cell_days, slot, finite(F.col("precip")), *carried, **aggregates
    )


def mask_days(stretches: DataFrame, bitmask_column: str) -> DataFrame:
    """Null out the days in a bitmask and mark them unreported, dropping stretches with no reported days left."""
    daily = F.transform(
        "daily", lambda rain, slot: F.when(~has_bit(F.col(bitmask_column), slot), rain)
    )
    reported = F.col("reported").bitwiseAND(F.bitwise_not(bitmask_column))
    return stretches.withColumns({"daily": daily, "reported": reported}).where(
        "reported != 0"
    )


def assemble_month_rows(stretches: DataFrame, place: str = "aoi_id") -> DataFrame:
    """Concatenate stretches into one row per ``place`` and month. Slots of missing stretches are null."""
    days_before = F.col("days_before")
    null_padding = F.array_repeat(F.lit(None), DAY_PACKING.width)

    def concat_stretches(name: str) -> Column:
        parts = (
            F.max(F.when(days_before == start, F.col(name)))
            for start in range(0, MAX_DAYS_PER_MONTH, DAY_PACKING.width)
        )
        return F.concat(*(F.coalesce(part, null_padding) for part in parts)).alias(name)

    return stretches.groupBy(
        place, "month_start", *get_block_key_columns(stretches)
    ).agg(
        *(
            concat_stretches(name)
            for name in ("daily", "cell_counts")
            if name in stretches.columns
        ),
        F.expr("bit_or(shiftleft(reported, days_before))").alias("reported"),
    )


def aggregate_area_months(weighted_stretches: DataFrame) -> DataFrame:
    """Aggregate weighted cell stretches into month rows per area, averaging each day over the cells with data."""
    return assemble_month_rows(DAY_PACKING.area_means(weighted_stretches))


def aggregate_zone_months(rain_grid: DataFrame, zones: Zones) -> DataFrame:
    """Aggregate a full grid into month rows per zone, scaling the partition count to the number of stretches.

    Partial sums are three times the size of a stretch, and map-side aggregation barely reduces them for small zones.
    Stretches are therefore repartitioned by block and month before being averaged and concatenated. Only large
    zones, which do benefit from map-side aggregation, are aggregated without repartitioning first.
    """
    is_large = F.col("n_cells") > MOST_GATHERED_CELLS
    shuffle_row_estimate = F.when(~is_large, F.col("count") / MEAN_STRETCH_DAYS)
    n_rows, has_large_zones = (
        zones.cover(rain_grid.groupBy("cell_id").count())
        .agg(sum_or_zero(shuffle_row_estimate), F.bool_or(is_large))
        .first()
    )

    stretches = cell_stretches(rain_grid)
    block_stretches = join_cells_to_blocks(
        stretches, zones.where(~is_large), CELLS_PER_BLOCK
    )
    repartitioned = repartition_and_explode_blocks(
        block_stretches,
        estimate_num_partitions(
            block_stretches.sparkSession, n_rows, STRETCHES_PER_TASK
        ),
        "month_start",
    )
    months = aggregate_area_months(repartitioned).drop(BLOCK_ID)
    return (
        months.union(aggregate_area_months(zones.where(is_large).cover(stretches)))
        if has_large_zones
        else months
    )


def explode_reported_days(months: DataFrame) -> DataFrame:
    """Explode month rows into one row per reported day, with its obs_date, tp and array index ``slot``."""
    return DAY_PACKING.unpack(months, "tp").withColumn(
        "obs_date", F.date_add("month_start", "slot")
    )


def daily_rain(months: DataFrame) -> DataFrame:
    """Return rainfall and the number of contributing cells per area and reported day."""
    return explode_reported_days(months).select(
        "aoi_id", "obs_date", "tp", F.get("cell_counts", "slot").alias("n_cells")
    )


def monthly_totals(
    months: DataFrame, place: str = "aoi_id", *carried: str
) -> DataFrame:
    """Compute tp, first12_tp and n_days (days with a value) per month row. Totals are not scaled for missing days."""
    daily = F.col("daily")
    return months.select(
        place,
        "month_start",
        *carried,
        array_sum(daily).alias("tp"),
        sum_of_days(daily, 1, EARLY_DAYS).alias("first12_tp"),
        F.size(F.array_compact(daily)).cast("bigint").alias("n_days"),
    )

"""Aggregate seasonal forecasts from cumulative ensemble grids into monthly totals per area."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.numbers import (
    EPSILON,
    finite,
    has_bit,
    coalesce_zero,
    repeatable_sum,
    sum_or_zero,
)
from rainshed.operators.blocks import (
    as_single_zone_blocks,
    get_block_key_columns,
    join_cells_to_blocks,
    repartition_and_explode_blocks,
)
from rainshed.operators.packing import PackedLayout
from rainshed.operators.rain import EARLY_DAYS
from rainshed.operators.skew import estimate_num_partitions
from rainshed.operators.zones import Zones

# Members are packed in groups of eight, with one row per location, run, group and step. Equal totals must give
# bit-identical area means, or a member with a constant total would get nonzero increments.
MEMBER_PACKING = PackedLayout(
    "by_member", 8, ("init_date", "member_group", "step_days"), repeatable_sum
)
AREA_RUN_KEY = ["aoi_id", "init_date"]
MONTHS_PER_RUN = 7
# Target number of packed rows averaged per task. The same task handles all downstream processing of their runs.
STEPS_PER_TASK = 250_000
# Zones with more cells than this are pre-aggregated across multiple tasks.
MOST_GATHERED_CELLS = 128
CELLS_PER_BLOCK = 128


def _with_member_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "member_group", F.floor(F.col("member_no") / MEMBER_PACKING.width)
    )


def pack_cell_steps(forecast_grid: DataFrame) -> DataFrame:
    """Pack the grid's ensemble members into arrays, dropping invalid steps that precede the start of a run."""
    grouped = _with_member_group(forecast_grid.where("step_days >= 0"))
    return MEMBER_PACKING.pack(
        grouped, F.pmod("member_no", MEMBER_PACKING.width), finite(F.col("tp"))
    )


def _estimate_steps_per_cell(forecast_grid: DataFrame) -> DataFrame:
    """Estimate packed rows (``n_steps``) per cell and member group as the largest row count of any member."""
    member_counts = _with_member_group(
        forecast_grid.groupBy("cell_id", "member_no").count()
    )
    return member_counts.groupBy("cell_id", "member_group").agg(
        F.max("count").alias("n_steps")
    )


def aggregate_zone_steps(forecast_grid: DataFrame, zones: Zones) -> DataFrame:
    """Compute packed cumulative totals per zone, partitioned by block and run with parallelism scaled to row count.

    Partial sums are several times larger than an input row, and map-side aggregation saves little for small zones,
    so their cell rows are repartitioned by block and run before averaging. Only large zones, which do benefit from
    map-side aggregation, are averaged first and then shuffled as a single cell of weight 1.
    """
    is_large_zone = F.col("n_cells") > MOST_GATHERED_CELLS
    shuffle_rows_per_cell = F.col("n_steps") / F.when(
        is_large_zone, F.col("n_cells")
    ).otherwise(1)
    n_rows, has_large_zones = (
        zones.cover(_estimate_steps_per_cell(forecast_grid))
        .agg(sum_or_zero(shuffle_rows_per_cell), F.bool_or(is_large_zone))
        .first()
    )

    steps = pack_cell_steps(forecast_grid)
    block_steps = join_cells_to_blocks(
        steps, zones.where(~is_large_zone), CELLS_PER_BLOCK
    )
    if has_large_zones:
        large_zone_means = MEMBER_PACKING.area_means(
            zones.where(is_large_zone).cover(steps)
        ).drop("cell_counts")
        block_steps = block_steps.unionByName(as_single_zone_blocks(large_zone_means))
    repartitioned = repartition_and_explode_blocks(
        block_steps,
        estimate_num_partitions(block_steps.sparkSession, n_rows, STEPS_PER_TASK),
        "init_date",
    )
    return MEMBER_PACKING.area_means(repartitioned).drop("cell_counts")


def _run_key(df: DataFrame) -> list[str]:
    return [*AREA_RUN_KEY, *get_block_key_columns(df)]


def member_increments(cumulative: DataFrame) -> DataFrame:
    """Convert packed cumulative area totals into each member's rainfall since its previous stored step.

    Step 0 serves only as the starting value. ``dropped`` flags members with a constant total, which is how
    unused members are stored. Output from ``aggregate_zone_steps`` is partitioned by block and run and retains
    the block ID, so neither this transformation nor those downstream need another shuffle.
    """
    series_window = Window.partitionBy(*_run_key(cumulative), "member_group")
    preceding_window = series_window.orderBy("step_days").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reported = F.col("reported")
    increments = F.col("growth")

    def compute_increment(slot: int, total: Column) -> Column:
        # Temporarily encode null totals as NaN so the lookback skips absent steps but stops at a missing total.
        stored_total = F.when(
            has_bit(reported, slot), F.coalesce(total, F.lit(math.nan))
        )
        return F.nanvl(
            total
            - coalesce_zero(
                F.last(stored_total, ignorenulls=True).over(preceding_window)
            ),
            F.lit(None),
        )

    unchanged_mask = sum(
        F.when(increments[slot] == 0, 1 << slot).otherwise(0)
        for slot in range(MEMBER_PACKING.width)
    )
    steps = (
        cumulative.withColumn(
            "growth",
            F.array(
                *(
                    compute_increment(*member)
                    for member in enumerate(MEMBER_PACKING.slots)
                )
            ),
        )
        .where("step_days > 0")
        .withColumns(
            {
                MEMBER_PACKING.values: increments,
                "moving": F.bit_or(reported - unchanged_mask).over(series_window),
            }
        )
    )
    return MEMBER_PACKING.unpack(steps, "increment").select(
        *_run_key(cumulative),
        (F.col("member_group") * MEMBER_PACKING.width + F.col("slot"))
        .cast("int")
        .alias("member_no"),
        "step_days",
        "increment",
        F.date_add("init_date", EARLY_DAYS + F.col("step_days")).alias("valid_date"),
        (~has_bit(F.col("moving"), F.col("slot"))).alias("dropped"),
    )


def audit_members(increments: DataFrame) -> DataFrame:
    """Report step, null and negative increment counts, total rain and the dropped flag per area, run and member."""
    increment = F.col("increment")
    return increments.groupBy(*_run_key(increments), "member_no").agg(
        F.count("*").alias("n_steps"),
        F.count_if(increment.isNull()).alias("n_missing"),
        F.count_if(increment < -EPSILON).alias("n_negative"),
        sum_or_zero(increment).alias("total_tp"),
        F.bool_and("dropped").alias("dropped"),
    )


def ensemble_mean(increments: DataFrame) -> DataFrame:
    """Average and count non-null rainfall increments per area, run and step, excluding dropped members."""
    return (
        increments.where("NOT dropped")
        .groupBy(*_run_key(increments), "step_days", "valid_date")
        .agg(F.avg("increment").alias("tp"), F.count("increment").alias("n_members"))
    )


def _month_rank(run_key: list[str]) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*run_key).orderBy("valid_month"))
        .alias("month_rank")
    )


def aggregate_run_months(increments: DataFrame) -> DataFrame:
    """Sum the ensemble mean by valid month and rank the months present in each run, starting at 1."""
    run_key = _run_key(increments)
    return (
        ensemble_mean(increments)
        .groupBy(*run_key, F.trunc("valid_date", "month").alias("valid_month"))
        .agg(sum_or_zero(F.col("tp")).alias("tp"), F.count("tp").alias("n_steps"))
        .select(*AREA_RUN_KEY, _month_rank(run_key), "valid_month", "tp", "n_steps")
    )


def first_months(months: DataFrame) -> DataFrame:
    """Keep each run's first seven months; an eighth would contain only a few days."""
    return months.where(F.col("month_rank") <= MONTHS_PER_RUN).drop("n_steps")


def member_totals(increments: DataFrame) -> DataFrame:
    """Return each run's first months with the ensemble tp and per-member ``totals`` in ascending order.

    Each increment is stacked into two rows, keyed by step and by member, to compute both in a single pass.
    """
    run_key = _run_key(increments)
    month_key = [*run_key, "valid_month"]
    by_step = F.col("by_step")
    rain = F.col("rain")
    stacked_keys = F.stack(
        F.lit(2), F.lit(True), "step_days", F.lit(False), "member_no"
    ).alias("by_step", "which")
    return (
        increments.where("NOT dropped")
        .withColumn("valid_month", F.trunc("valid_date", "month"))
        .select(*month_key, "increment", stacked_keys)
        .groupBy(*month_key, "by_step", "which")
        .agg(
            F.when(by_step, F.avg("increment"))
            .otherwise(F.sum("increment"))
            .alias("rain")
        )
        .groupBy(*month_key)
        .agg(
            sum_or_zero(F.when(by_step, rain)).alias("tp"),
            F.sort_array(F.collect_list(F.when(~by_step, rain))).alias("totals"),
        )
        .select(*AREA_RUN_KEY, "valid_month", "tp", "totals", _month_rank(run_key))
        .transform(first_months)
    )


def dry_odds(totals_with_normals: DataFrame) -> DataFrame:
    """Compute the min, median and max member total per forecast month, and the fraction below ``tp_mean``."""
    totals, normal = F.col("totals"), F.col("tp_mean")
    n_members = F.size(totals)
    n_dry = F.size(F.filter(totals, lambda total: normal - total > EPSILON))
    lower_median, upper_median = (
        F.get(totals, (rank / 2).cast("int")) for rank in (n_members - 1, n_members)
    )
    return totals_with_normals.select(
        *AREA_RUN_KEY,
        "month_rank",
        "valid_month",
        n_members.cast("bigint").alias("n_members"),
        F.array_min(totals).alias("tp_min"),
        ((lower_median + upper_median) / 2).alias("tp_median"),
        F.array_max(totals).alias("tp_max"),
        F.when(normal.isNotNull(), F.try_divide(n_dry, n_members)).alias("dry_odds"),
    )

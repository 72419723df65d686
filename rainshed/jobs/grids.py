"""Ingest raw grids and patches into tables partitioned by month or forecast run, and keep monthly rain up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period, utc_month
from rainshed.functions.numbers import array_sum
from rainshed.jobs.areas import load_current_areas
from rainshed.operators import grids, rain
from rainshed.operators.areas import SOUTHERN_AFRICA, Region, shapes_with_listings
from rainshed.operators.climate import AreaClimate
from rainshed.operators.patches import IMAGE_KEY
from rainshed.operators.skew import estimate_num_partitions
from rainshed.operators.zones import Zones
from rainshed.session import materialize
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction

CLEAN_RAIN = Table("clean_rain", partition_by=("month_start",), sort_by=("cell_id",))
CLEAN_FORECASTS = Table(
    "clean_forecasts", partition_by=("init_date",), sort_by=("cell_id",)
)
CLEAN_PATCHES = {
    name: Table(
        f"clean_{name}",
        partition_by=("collection_name", "scene_month"),
        sort_by=tuple(IMAGE_KEY),
    )
    for name in ("scene_patches", "radar_patches")
}
MONTHLY_RAIN = Table(
    "monthly_rain", key=("aoi_id", "month_start"), partition_by=("rain_year",)
)
# Approximate number of cell-day rows that each task sorts when writing clean rain.
DAYS_PER_TASK = 1_500_000


def ingest_rain(
    inputs: Inputs, store: Store, period: Period | None = None
) -> DataFrame:
    """Load or replace every month that overlaps the period, in full; return the table's data quality report."""
    raw = inputs.read("rain_grid", period and period.whole_months())
    num_partitions = estimate_num_partitions(inputs.spark, raw.count(), DAYS_PER_TASK)
    sort_columns = ["month_start", "cell_id"]
    # Both shuffles move packed rows; only the write tasks unpack them into daily rows.
    packed_rain = grids.deduplicate_rain(raw).repartitionByRange(
        num_partitions, *sort_columns
    )
    with store.transaction() as txn:
        txn.replace_partitions(
            CLEAN_RAIN,
            grids.clean_rain(packed_rain).sortWithinPartitions(*sort_columns),
            arranged=True,
        )
    return grids.rain_quality(store.read(CLEAN_RAIN))


def ingest_forecasts(
    inputs: Inputs, store: Store, period: Period | None = None
) -> DataFrame:
    """Load or replace the forecast runs that start in the period; return the table's completeness report."""
    raw = inputs.read("forecast_grid", period)
    with store.transaction() as txn:
        txn.replace_partitions(CLEAN_FORECASTS, grids.clean_forecasts(raw))
    return grids.forecast_quality(store.read(CLEAN_FORECASTS))


def ingest_patches(
    inputs: Inputs,
    store: Store,
    period: Period | None = None,
    source: str = "scene_patches",
) -> DataFrame:
    """Load patches partitioned by scene collection and month, optionally for a period; return counts per partition.

    Patches whose scene is not in the catalogue, or has no timestamp, are loaded only when no period is given.
    """
    table = CLEAN_PATCHES[source]
    scene_partitions = inputs.read("scenes").select(
        "scene_id", "collection_name", utc_month(F.col("acquired_at"))
    )
    scene_partitions = scene_partitions.toDF("scene_id", *table.partition_by).distinct()
    patches = inputs.read(source).join(
        materialize(scene_partitions), "scene_id", "left"
    )
    with store.transaction() as txn:
        if period:
            txn.replace_partitions(
                table, patches.where(period.meets_month("scene_month"))
            )
        else:
            txn.overwrite(table, patches)
    return (
        store.read(table)
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("n_patches"))
    )


def with_ingested_grids(inputs: Inputs, store: Store) -> Inputs:
    """Return inputs that read the ingested tables from the store, so that period filters prune partitions."""
    tables = {
        "rain_grid": CLEAN_RAIN,
        "forecast_grid": CLEAN_FORECASTS,
        **CLEAN_PATCHES,
    }
    return inputs.replacing(
        **{
            name: store.read(table)
            for name, table in tables.items()
            if store.has(table)
        }
    )


def _upsert_changed_months(
    change: Transaction, months: DataFrame, count_column: str
) -> None:
    """Upsert the area months that are new or whose number of grid values, in ``count_column``, has changed."""
    changed_months = months.join(
        change.stored_near(MONTHLY_RAIN, months),
        [*rain.AREA_MONTH_KEY, count_column],
        "anti",
    )
    change.upsert(MONTHLY_RAIN, changed_months)


def _finalise_months(store: Store, zones: Zones, packed_rain: DataFrame) -> None:
    on_time_months = rain.aggregate_area_months(
        zones.cover(rain.mask_days(packed_rain, "late"))
    )
    with_counts = on_time_months.withColumn(
        "n_at_close", array_sum(F.col("cell_counts")).cast("bigint")
    )
    totals = zones.spread(rain.monthly_totals(with_counts, "aoi_id", "n_at_close"))
    closed_months = totals.selectExpr(
        "*", "year(month_start) AS rain_year", "0L AS n_late", "tp AS tp_at_close"
    )
    with store.transaction() as txn:
        _upsert_changed_months(txn, txn.stage(closed_months), "n_at_close")


def _apply_late_rain(store: Store, zones: Zones, packed_rain: DataFrame) -> None:
    late_rain = zones.cover(packed_rain.where("late != 0"))
    affected_months = late_rain.groupBy(*rain.AREA_MONTH_KEY).agg(
        F.sum(F.bit_count("late")).alias("n_late")
    )
    months = rain.aggregate_area_months(
        zones.cover(packed_rain, only=affected_months.drop("n_late"))
    )
    final_totals = rain.monthly_totals(months).join(
        affected_months, rain.AREA_MONTH_KEY
    )
    with store.transaction() as txn:
        corrected = txn.stage(
            zones.spread(final_totals).withColumn("rain_year", F.year("month_start"))
        )
        at_close = txn.stored_near(MONTHLY_RAIN, corrected).select(
            *rain.AREA_MONTH_KEY, "n_at_close", "tp_at_close"
        )
        _upsert_changed_months(
            txn, corrected.join(at_close, rain.AREA_MONTH_KEY, "left"), "n_late"
        )


def restate_monthly_rain(
    inputs: Inputs,
    store: Store,
    region: Region = SOUTHERN_AFRICA,
    period: Period | None = None,
) -> DataFrame:
    """Store monthly totals as of month close, then restate the months affected by late-arriving data.

    A restated month keeps its ``tp_at_close``. Returns the restated months.
    """
    shapes = shapes_with_listings(load_current_areas(inputs, store), region)
    climate = AreaClimate(inputs, shapes, period and period.whole_months())
    packed_rain = materialize(climate.cell_stretches(late=rain.late_days_bitmask()))
    _finalise_months(store, climate.rain_zones, packed_rain)
    _apply_late_rain(store, climate.rain_zones, packed_rain)
    restated = store.read(MONTHLY_RAIN).where("n_late > 0")
    return restated.select(
        *rain.AREA_MONTH_KEY, "n_late", "tp_at_close", F.col("tp").alias("tp_final")
    )

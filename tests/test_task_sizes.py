"""Task sizes stay bounded as the grids grow, and rows are shuffled without partial aggregates."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from rainshed import plans
from rainshed.operators import blocks, forecast, pruning, rain, skew
from rainshed.operators.climate import AreaClimate
from rainshed.operators.zones import Zones
from tests.comparison import assert_results_equal
from tests.rows import area, listed, polygon, rectangle
from tests.shuffles import shuffles_forecast_sums, shuffles_grid_per_zone


@pytest.fixture
def strip(inputs_of):
    """Build a row of 21 forecast cells with a field spanning each border, and 12 runs of 2 members and 5 steps."""
    borders = [20.25 + cell / 4 for cell in range(20)]
    geometries = [
        polygon(rectangle(border - 0.0625, -19.9, border + 0.0625, -19.8))
        for border in borders
    ]
    return inputs_of(
        areas=[
            area(aoi_id, geometry, "agricultural_area")
            for aoi_id, geometry in enumerate(geometries)
        ],
        grid_cells=[
            dict(cell_id=cell, grid_name="forecast", lon=20.125 + cell / 4, lat=-19.875)
            for cell in range(21)
        ],
        forecast_grid=[
            dict(
                cell_id=cell,
                init_date=date(2020, month, 1),
                member_no=member,
                step_days=day,
                tp=cell * member * day,
            )
            for cell, month, member, day in product(
                range(21), range(1, 13), range(2), range(1, 6)
            )
        ],
    )


def test_forecast_partition_count_scales_with_input_size(strip, monkeypatch):
    monkeypatch.setattr(forecast, "STEPS_PER_TASK", 40)
    steps_df = AreaClimate(strip).from_increments(
        lambda df: df.withColumn("task", F.spark_partition_id())
    )
    sizes = [size for _, size in listed(steps_df.groupBy("task").count())]
    assert sum(sizes) == 20 * 12 * 2 * 5
    assert max(sizes) < sum(sizes) / 15


@pytest.mark.parametrize("most_cells", [0, 1])
def test_partial_aggregation_of_large_zones_preserves_increments(
    spark, odd, configured, monkeypatch, most_cells
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(forecast, "MOST_GATHERED_CELLS", most_cells)
    result_df = plans.forecast.ensemble_member_rain(spark, odd.inputs.folder)
    assert shuffles_forecast_sums(result_df)
    assert_results_equal(result_df, odd.expected("ensemble_member_rain"))


@pytest.mark.parametrize(
    "name",
    [
        "precipitation_events",
        "forecast_skill",
        "forecast_calibration",
        "forecast_reliability",
        "precipitation_run_report",
        "blended_spi",
        "drought_outlook_model",
        "requested_precipitation_events",
        "orphan_forecasts",
        "ensemble_member_rain",
        "area_baseline_refresh",
        "ensemble_mean_rain",
        "ensemble_member_audit",
        "ensemble_dry_odds",
        "forecast_drought_warnings",
        "forecast_spi",
        "forecast_months",
    ],
)
def test_small_zones_do_not_shuffle_partial_forecast_sums(
    spark, odd, written_plans, name
):
    assert not shuffles_forecast_sums(
        plans.get_queries()[name](spark, odd.inputs.folder), written_plans
    )


def test_rain_partition_count_scales_with_input_size(inputs_of, monkeypatch):
    monkeypatch.setattr(rain, "STRETCHES_PER_TASK", 20)
    borders = [20.05 + cell / 20 for cell in range(20)]
    geometries = [
        polygon(rectangle(border - 0.01, -19.99, border + 0.01, -19.96))
        for border in borders
    ]
    inputs = inputs_of(
        areas=[
            area(aoi_id, geometry, "agricultural_area")
            for aoi_id, geometry in enumerate(geometries)
        ],
        grid_cells=[
            dict(cell_id=cell, grid_name="rain", lon=20.025 + cell / 20, lat=-19.975)
            for cell in range(21)
        ],
        rain_grid=[
            dict(cell_id=cell, obs_date=date(2020, month, day), precip=cell)
            for cell, month, day in product(range(21), range(1, 13), range(1, 29))
        ],
    )
    months_df = AreaClimate(inputs).from_rain_months(
        lambda df: df.withColumn("task", F.spark_partition_id())
    )
    totals = rain.monthly_totals(months_df, "aoi_id", "task").collect()
    assert len(totals) == 20 * 12
    assert [row.tp for row in totals] == pytest.approx(
        [28 * (row.aoi_id + 0.5) for row in totals]
    )
    assert max(Counter(row.task for row in totals).values()) < len(totals) / 15


@pytest.mark.parametrize("most_cells", [0, 1])
def test_partial_aggregation_of_large_zones_preserves_daily_rain(
    spark, odd, configured, monkeypatch, most_cells
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(rain, "MOST_GATHERED_CELLS", most_cells)
    result_df = plans.rain.area_daily_rain(spark, odd.inputs.folder)
    assert shuffles_grid_per_zone(result_df)
    assert_results_equal(result_df, odd.expected("area_daily_rain"))


def make_border_zones(spark, n_fields):
    weights_df = spark.range(2 * n_fields).selectExpr(
        "id DIV 2 AS aoi_id", "id % 2 AS cell_id", "(id + 1) / 1e4 AS weight"
    )
    return Zones.on_grid("rain", weights_df.withColumn("grid_name", F.lit("rain")))


def test_block_join_emits_one_row_per_cell_for_all_its_fields(spark):
    joined_df = blocks.join_cells_to_blocks(
        spark.range(3).toDF("cell_id"), make_border_zones(spark, 50), 100
    )
    assert [sorted(row.aoi_ids) for row in joined_df.collect()] == [list(range(50))] * 2


def test_skewed_border_is_split_into_bounded_blocks_of_whole_zones(spark):
    zones = make_border_zones(spark, 1_000)
    joined_df = blocks.join_cells_to_blocks(
        spark.range(2).selectExpr("id AS cell_id", "1 AS day"), zones, 25
    )
    rows = blocks.repartition_and_explode_blocks(joined_df, 8, "day").collect()
    assert sorted((row.aoi_id, row.weight) for row in rows) == [
        (i // 2, (i + 1) / 1e4) for i in range(2_000)
    ]
    assert len({(row.aoi_id, row.block_id) for row in rows}) == 1_000
    assert max(Counter(row.block_id for row in rows).values()) < 25 + 2
    assert joined_df.count() < len(rows) / 10


@pytest.mark.parametrize(
    "name",
    [
        "precipitation_events",
        "forecast_skill",
        "forecast_calibration",
        "forecast_reliability",
        "precipitation_run_report",
        "blended_spi",
        "drought_outlook_model",
        "requested_precipitation_events",
        "orphan_forecasts",
        "ensemble_member_rain",
        "area_baseline_refresh",
        "ensemble_mean_rain",
        "ensemble_member_audit",
        "ensemble_dry_odds",
        "forecast_drought_warnings",
        "forecast_spi",
        "forecast_months",
    ],
)
def test_grid_rows_are_exploded_per_zone_only_after_final_shuffle(
    spark, odd, written_plans, name
):
    assert not shuffles_grid_per_zone(
        plans.get_queries()[name](spark, odd.inputs.folder), written_plans
    )

"""Query plans stay efficient and results stay correct with broadcast joins disabled and skewed keys."""

import math
import re
from datetime import date

import pytest
from pyspark import TaskContext

from rainshed import Period, plans
from rainshed.jobs import grids, products
from rainshed.operators import pruning, scenes, shapes, skew
from rainshed.operators.climate import AreaClimate
from rainshed.operators.imagery import AreaImagery
from rainshed.operators.predictors import PatchPredictor, PixelRule
from rainshed.operators.zones import Zones
from tests.comparison import assert_results_equal
from tests.rows import area, listed, polygon

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture
def plan_of(capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "area_daily_rain",
        "forecast_spi",
        "late_rain_restatement",
        "stream_observed_spi",
        "scene_search",
        "requested_scene_search",
        "requested_precipitation_events",
        "area_basin_assignment",
        "ndvi_within_shape",
        "precipitation_events",
        "run_request_plan",
        "upstream_catchments",
    ],
)
def test_salted_and_shuffle_joins_return_expected_rows(
    odd, configured, monkeypatch, plan_of, written_plans, name
):
    configured(NO_BROADCAST_CONF)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "OTHERS_PER_SALT", 20)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 0)
    result_df = plans.get_queries()[name](odd.inputs.spark, odd.inputs.folder)
    plan = plan_of(result_df)
    assert not [
        operator
        for operator in (*SLOW_OPERATORS, "BroadcastExchange")
        if operator in plan
    ]
    assert not [
        operator
        for operator in (*SLOW_OPERATORS, "BroadcastExchange")
        if operator in "".join(written_plans)
    ]
    assert_results_equal(result_df, odd.expected(name))


def count_column_shuffles(column, df):
    """Count the shuffle exchanges in the executed plan whose output includes the column."""
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    stack, n_shuffles = [plan], 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
            continue
        n_shuffles += node.nodeName() == "Exchange" and bool(
            re.search(rf"\b{column}#", node.output().toString())
        )
        stack += (node.children().apply(i) for i in range(node.children().size()))
    return n_shuffles


@pytest.mark.parametrize(
    ("name", "band", "n_shuffles"),
    [
        ("water_occurrence", "nir", 0),
        ("ndvi_within_shape", "nir", 1),
        ("ndvi_peak_composite", "nir", 1),
        ("radar_moisture_retrieval", "backscatter", 1),
    ],
)
def test_bands_are_shuffled_at_most_once(
    spark, odd, configured, monkeypatch, name, band, n_shuffles
):
    configured(NO_BROADCAST_CONF)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 0)
    result_df = plans.get_queries()[name](spark, odd.inputs.folder)
    assert_results_equal(result_df, odd.expected(name))
    assert count_column_shuffles(band, result_df) == n_shuffles


@pytest.mark.parametrize("limit", ["no key", "the scenes but not the images"])
def test_patches_are_filtered_before_inference(
    odd, store, configured, monkeypatch, limit
):
    expected = odd.expected("water_extent_events")
    expected_keys = {(row["aoi_id"], row["scene_id"]) for row in expected.to_pylist()}
    configured(NO_BROADCAST_CONF)
    monkeypatch.setattr(
        pruning,
        "MAX_BROADCAST_KEYS",
        0 if limit == "no key" else len(expected_keys) - 1,
    )

    def check_keys_and_predict(patches_df):
        assert set(listed(patches_df, "aoi_id", "scene_id")) == expected_keys
        return PixelRule()(patches_df)

    assert_results_equal(
        products.run_water(odd.inputs, store, predictor=check_keys_and_predict),
        expected,
    )
    assert_results_equal(AreaImagery.for_water(odd.inputs).water_events(), expected)


def test_ingested_patch_scans_use_partition_pruning(odd, store, written_plans):
    grids.ingest_patches(odd.inputs, store)
    ingested_inputs = grids.with_ingested_grids(odd.inputs, store)
    assert_results_equal(
        products.run_water(ingested_inputs, store), odd.expected("water_extent_events")
    )
    scans = [
        line
        for line in "".join(written_plans).splitlines()
        if "clean_scene_patches" in line
    ]
    partition_filter_pattern = re.compile(
        r"PartitionFilters: \[[^\]]*scene_month[^\]]*collection_name"
    )
    assert scans and all(map(partition_filter_pattern.search, scans))


def count_rows_per_partition(df):
    return [
        size
        for _, size in listed(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


@pytest.mark.parametrize("broadcast", ["neither", "rows", "others"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, configured, broadcast
):
    configured({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "16"})
    left_df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 30) AS key"
    )
    right_df = spark.range(30_000).selectExpr("id DIV 10 AS key", "id AS other_id")
    left_df = left_df.hint("broadcast") if broadcast == "rows" else left_df
    right_df = right_df.hint("broadcast") if broadcast == "others" else right_df
    joined_df = skew.salted_join(left_df, right_df, ["key"], "id")
    sizes = count_rows_per_partition(joined_df)
    assert sum(sizes) == joined_df.distinct().count() == 900_000
    assert max(sizes) < sum(sizes) / 8


def test_doubly_salted_join_handles_right_side_skew(spark, configured, monkeypatch):
    configured({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(skew, "OTHERS_PER_SALT", 300)
    left_df = spark.range(30_000).selectExpr("id", "id DIV 10 AS key")
    right_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 30) AS key", "id AS other_id"
    )
    joined_df = skew.doubly_salted_join(left_df, right_df, ["key"], "id", "other_id")
    sizes = count_rows_per_partition(joined_df)
    assert sum(sizes) == joined_df.distinct().count() == 900_000
    assert max(sizes) < sum(sizes) / 8


def test_complex_polygon_is_distributed_across_partitions(inputs_of, configured):
    configured({"spark.sql.shuffle.partitions": "16"})
    circle = [[math.cos(step / 1_000), math.sin(step / 1_000)] for step in range(6_283)]
    polygon_df = shapes.with_edges(
        shapes.parse_shapes(inputs_of(areas=[area(1, polygon(circle))]).read("areas"))
    )
    sizes = count_rows_per_partition(
        shapes.split_into_slabs(polygon_df, "aoi_id").selectExpr("explode(edges)")
    )
    assert max(sizes) < sum(sizes) / 3


def test_fields_in_skewed_cell_are_split_across_zones(spark):
    weights_df = spark.range(10_000).selectExpr(
        "id AS aoi_id", "1L AS cell_id", "'rain' AS grid_name", "1e-4D AS weight"
    )
    sizes = [
        size
        for _, size in listed(
            Zones.on_grid("rain", weights_df).members.groupBy("zone_id").count()
        )
    ]
    assert sum(sizes) == 10_000
    assert skew.ROWS_PER_SALT / 2 < min(sizes) and max(sizes) < 2 * skew.ROWS_PER_SALT


def test_date_and_cell_filters_are_applied_before_packing(odd, plan_of):
    plan = plan_of(
        AreaClimate(odd.inputs, period=Period.years(2020, 2020)).cell_stretches()
    )
    assert (
        "GreaterThanOrEqual(obs_date,2020-01-01)" in plan
        and "LessThanOrEqual(cell_id,9)" in plan
    )
    assert "ReadSchema: struct<cell_id:bigint,obs_date:date,precip:double>" in plan
    assert plan.index("partial_max") < plan.index("LeftSemi")


def test_search_predicates_are_pushed_down_to_catalogue_scan(odd, plan_of):
    catalogue_df = scenes.catalogue(
        odd.inputs.read("scenes"), Period(date(2020, 1, 1), date(2020, 1, 8))
    )
    plan = plan_of(catalogue_df.where(scenes.WATER_SEARCHES["landsat-8"].matches()))
    assert (
        "GreaterThanOrEqual(acquired_at," in plan
        and "EqualTo(platform,LANDSAT_8)" in plan
    )


def test_product_scan_prunes_bands_and_pushes_down_key_ranges(spark, odd, plan_of):
    plan = plan_of(plans.imagery.ndvi_monthly_anomaly(spark, odd.inputs.folder))
    assert "red:array<smallint>,nir:array<smallint>>" in plan and "green:" not in plan
    assert (
        "LessThanOrEqual(aoi_id,13)" in plan and "GreaterThanOrEqual(scene_id," in plan
    )


def test_task_retries_store_each_event_exactly_once(odd, store):
    def fail_on_first_attempt(bands):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss")
        return bands["green"] > bands["nir"]

    events_df = products.run_water(
        odd.inputs, store, predictor=PatchPredictor(fail_on_first_attempt)
    )
    assert_results_equal(events_df, odd.expected("water_extent_events"))
    assert store.read(products.EVENTS).count() == events_df.count()

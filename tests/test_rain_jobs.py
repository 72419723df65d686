"""Test the tables written by the rain jobs, including after reruns, partial runs and failures."""

import json
import math
from datetime import date
from unittest.mock import Mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rainshed import Period
from rainshed.jobs import baselines, grids, products, requests
from rainshed.jobs.areas import AREAS, BUCKET, SKIPPED_AREAS
from rainshed.operators import posts
from rainshed.operators.areas import Region
from rainshed.operators.spi import LEADS
from rainshed.sources.files import HadoopFileSystem
from tests.comparison import assert_results_equal
from tests.odd_world import make_edge_case_tables
from tests.rows import append_parquet_file, at, listed

YEAR_2020 = Period.years(2020, 2020)


def read_stored_areas(store):
    return {
        row.aoi_id: row.asDict() for row in store.read(AREAS).drop(BUCKET).collect()
    }


def test_baseline_overwrites_only_target_areas_and_property(odd, store):
    source_areas = {row["aoi_id"]: row for row in odd.expected("areas").to_pylist()}
    listed_ids = set(odd.expected("area_listing")["aoi_id"].to_pylist())
    baselines.store_rain_normals(odd.inputs, store)
    first_snapshot = read_stored_areas(store)
    assert first_snapshot.keys() == source_areas.keys()
    for aoi_id, row in first_snapshot.items():
        assert row == source_areas[aoi_id] | (
            {"properties": row["properties"]} if aoi_id in listed_ids else {}
        )
    properties, source_properties = (
        json.loads(rows[1]["properties"]) for rows in (first_snapshot, source_areas)
    )
    assert properties | {"CHIRPS_SPI": None} == source_properties | {"CHIRPS_SPI": None}
    assert properties["CHIRPS_SPI"].keys() == {"mean", "std", "median", "max", "min"}
    assert "CHIRPS_SPI" not in json.loads(first_snapshot[12]["properties"])
    assert listed(store.read(SKIPPED_AREAS), "aoi_id", "reason") == [
        *((aoi_id, "geometry") for aoi_id in (12, 14, 17, 18)),
        *((aoi_id, "no_cells") for aoi_id in (19, 20)),
    ]

    region_without_basins = Region.from_box(175, 85, 176, 86)
    normals = baselines.store_rain_normals(
        odd.inputs, store, region_without_basins, YEAR_2020
    )
    assert listed(normals.where("aoi_id = 1"), "month_no", "n_years") == [
        (month, 1) for month in range(1, 13)
    ]
    assert_results_equal(
        normals.where("aoi_id = 2"),
        odd.expected("rain_climatology").filter(pc.field("aoi_id") == 2),
    )
    assert read_stored_areas(store)[2] == first_snapshot[2]
    assert (
        "std" not in json.loads(read_stored_areas(store)[1]["properties"])["CHIRPS_SPI"]
    )


def test_baseline_refresh_is_idempotent_after_failed_write(odd, store, monkeypatch):
    baselines.refresh_baselines(odd.inputs, store)
    committed_manifest = store.manifest()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(
            HadoopFileSystem, "create_text", Mock(side_effect=OSError("made-up stop"))
        )
        baselines.store_rain_normals(odd.inputs, store, period=YEAR_2020)
    assert store.manifest() == committed_manifest
    assert_results_equal(
        baselines.refresh_baselines(odd.inputs, store),
        odd.expected("area_baseline_refresh"),
    )


def test_rain_job_stores_events_skipped_areas_and_orphan_forecasts(odd, store):
    products.run_precipitation(odd.inputs, store)
    stored_events = {
        (row.aoi_id, row.datetime): row for row in store.read(products.EVENTS).collect()
    }
    for event in odd.expected("precipitation_events").to_pylist():
        row = stored_events[event["aoi_id"], event["event_date"]]
        values = json.loads(row.keyed_values)
        scores = {"CHIRPS_SPI_actual": event["observed"], "MIXED_SPI": event["blended"]}
        scores |= {str(lead_no): event[column] for lead_no, column in LEADS.items()}
        assert values.get("FORECAST_SPI") != {} and row.labels == [
            "total_precipitation"
        ]
        flattened = values.pop("FORECAST_SPI", {}) | values
        assert flattened == pytest.approx(
            {key: score for key, score in scores.items() if score is not None}, abs=1e-8
        )

    report = odd.expected("precipitation_run_report").to_pylist()
    skipped = sorted(
        (row["aoi_id"], row["outcome"])
        for row in report
        if row["outcome"] not in ("ok", "no_rain")
    )
    assert listed(store.read(SKIPPED_AREAS), "aoi_id", "reason") == skipped
    assert (
        store.read(products.ORPHAN_FORECASTS).count()
        == sum(row["n_orphan_runs"] for row in report)
        > 0
    )


def test_rerun_reuses_stored_baselines_and_weights_without_duplicating_events(
    odd, inputs_of, store
):
    products.run_precipitation(odd.inputs, store)
    baselines.store_cell_weights(odd.inputs, store)
    tables = make_edge_case_tables()
    recent_rows = [row for row in tables["rain_grid"] if row["obs_date"].year == 2020]
    recent_inputs = inputs_of(**{**tables, "rain_grid": recent_rows, "grid_cells": []})
    rerun_df = products.run_precipitation(
        recent_inputs, store, [1], YEAR_2020, ["back-cast"], reuse_weights=True
    )

    all_events = odd.expected("precipitation_events")
    expected = all_events.filter(
        (pc.field("aoi_id") == 1) & (pc.field("event_date") >= YEAR_2020.first)
    )
    assert_results_equal(
        rerun_df.select("event_date", "observed"),
        expected.select(["event_date", "observed"]),
    )
    assert rerun_df.where("coalesce(blended, lead_1) IS NOT NULL").isEmpty()
    assert store.read(products.EVENTS).count() == all_events.num_rows


def test_full_run_has_baselines_for_all_areas_after_initial_single_area_run(odd, store):
    products.run_precipitation(odd.inputs, store, [1], YEAR_2020)
    assert_results_equal(
        products.run_precipitation(odd.inputs, store),
        odd.expected("precipitation_events"),
    )


def test_campaign_resumes_after_skipped_areas(odd, store):
    skipped_ids = sorted(set(odd.expected("area_listing")["aoi_id"].to_pylist()))[:3]
    remaining_events = odd.expected("precipitation_events").filter(
        ~pc.field("aoi_id").isin(skipped_ids)
    )
    assert_results_equal(
        products.run_campaign(odd.inputs, store, skip=3), remaining_events
    )


def test_ingested_grids_produce_same_events_and_support_partition_pruning(
    odd, inputs_of, store, capsys
):
    grids.ingest_rain(odd.inputs, store)
    grids.ingest_forecasts(odd.inputs, store)
    ingested = grids.with_ingested_grids(
        inputs_of(**make_edge_case_tables() | {"rain_grid": [], "forecast_grid": []}),
        store,
    )
    assert_results_equal(
        products.run_precipitation(ingested, store),
        odd.expected("precipitation_events"),
    )
    for name, partition_column in (
        ("rain_grid", "month_start"),
        ("forecast_grid", "init_date"),
    ):
        ingested.read(name, YEAR_2020).explain()
        assert (
            f"PartitionFilters: [isnotnull({partition_column}"
            in capsys.readouterr().out
        )


def test_rain_job_rejects_unknown_outputs(odd, store):
    with pytest.raises(ValueError, match="hindcast"):
        products.run_precipitation(odd.inputs, store, outputs=["hindcast"])


def test_feed_export_writes_valid_events_and_is_idempotent(spark, odd, store):
    products.export_feed(odd.inputs, store)
    assert_results_equal(
        products.export_feed(odd.inputs, store), odd.expected("event_feed_export")
    )
    partition_dirs = store.folders(products.EVENT_FEED)
    labels = sorted(path.rpartition("=")[2] for path in partition_dirs)
    assert labels == ["ndvi", "soil_moisture", "total_precipitation", "water_extents"]
    validated_df = posts.validate_posts(
        spark.read.text(partition_dirs).selectExpr("concat('[', value, ']') AS body")
    )
    assert listed(
        validated_df.selectExpr("status", "body RLIKE 'NaN|Infinity'").distinct()
    ) == [("created", False)]


def test_ingested_rain_is_deduplicated_and_sorted_by_cell_within_files(odd, store):
    grids.ingest_rain(odd.inputs, store)
    raw = odd.inputs.read("rain_grid")
    cleaned = (
        raw.replace([math.nan, math.inf, -math.inf], None, "precip")
        .groupBy(*raw.columns)
        .count()
    )
    assert_results_equal(
        store.read(grids.CLEAN_RAIN).drop("month_start"),
        cleaned.withColumnRenamed("count", "n_copies"),
    )
    for path in store.read(grids.CLEAN_RAIN).inputFiles():
        cell_ids = pq.read_table(path)["cell_id"].to_pylist()
        assert cell_ids == sorted(cell_ids)


def test_large_month_is_range_partitioned_into_small_sorted_files(
    inputs_of, store, monkeypatch
):
    monkeypatch.setattr(grids, "DAYS_PER_TASK", 500)
    cell_days = [
        (cell, date(2020, 1, day)) for cell in range(400) for day in range(1, 32)
    ]
    rows = [
        dict(cell_id=cell, tile_id=1, obs_date=day, precip=1.0)
        for cell, day in cell_days
    ]
    grids.ingest_rain(inputs_of(rain_grid=rows), store)
    assert listed(store.read(grids.CLEAN_RAIN), "cell_id", "obs_date") == cell_days
    files = sorted(
        pq.read_table(path)["cell_id"].to_pylist()
        for path in store.read(grids.CLEAN_RAIN).inputFiles()
    )
    assert max(map(len, files)) < 1_000
    assert [cell for cells in files for cell in cells] == [
        cell for cell, _ in cell_days
    ]


def test_reingesting_month_overwrites_only_that_partition(inputs_of, store):
    def make_inputs(precip, *days):
        return inputs_of(
            rain_grid=[
                dict(cell_id=1, tile_id=1, obs_date=day, precip=precip) for day in days
            ]
        )

    jan_1 = date(2020, 1, 1)
    jan_15 = date(2020, 1, 15)
    jan_31 = date(2020, 1, 31)
    feb_1 = date(2020, 2, 1)
    grids.ingest_rain(make_inputs(1.0, jan_1, feb_1), store)
    grids.ingest_rain(make_inputs(2.0, jan_31, feb_1), store, Period(jan_15, jan_15))
    assert listed(store.read(grids.CLEAN_RAIN), "obs_date", "precip") == [
        (jan_31, 2.0),
        (feb_1, 1.0),
    ]


def test_reingesting_forecast_run_overwrites_only_that_partition(inputs_of, store):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)

    def make_inputs(tp):
        rows = [
            dict(cell_id=1, init_date=run, member_no=0, step_days=1, tp=tp)
            for run in (january, february)
        ]
        return inputs_of(forecast_grid=rows)

    grids.ingest_forecasts(make_inputs(1.0), store)
    grids.ingest_forecasts(make_inputs(float("inf")), store, Period(january, january))
    assert listed(store.read(grids.CLEAN_FORECASTS), "init_date", "tp") == [
        (january, None),
        (february, 1.0),
    ]


def test_late_arriving_data_restates_monthly_rain_idempotently(odd, inputs_of, store):
    tables = make_edge_case_tables()
    initial_rows = [
        row
        for row in tables["rain_grid"]
        if row["published_at"] < at("2020-03-20T00:00")
    ]
    inputs = inputs_of(**{**tables, "rain_grid": initial_rows})
    grids.restate_monthly_rain(inputs, store)
    append_parquet_file(inputs.folder, "rain_grid", tables["rain_grid"])
    for _ in range(2):
        assert_results_equal(
            grids.restate_monthly_rain(inputs, store),
            odd.expected("late_rain_restatement"),
        )
        expected = odd.expected("area_monthly_rain")
        assert_results_equal(
            store.read(grids.MONTHLY_RAIN).select(*expected.column_names), expected
        )


def test_completed_rain_runs_are_not_rewritten(odd, inputs_of, store):
    tables = make_edge_case_tables()
    inputs = inputs_of(**{**tables, "run_requests": tables["run_requests"][::2]})
    requests.serve_rain_runs(inputs, store)
    append_parquet_file(inputs.folder, "run_requests", tables["run_requests"][1::2])
    assert_results_equal(
        requests.serve_rain_runs(inputs, store),
        odd.expected("requested_precipitation_events"),
    )

    rejected_df = store.read(requests.REJECTED_RUNS)
    finished_df = store.read(requests.FINISHED_RUNS)
    requested_ids = sorted(
        (row["run_id"],)
        for row in tables["run_requests"]
        if row["flow_name"] == "precipitation"
    )
    assert (
        listed(rejected_df.select("run_id").union(finished_df.select("run_id")))
        == requested_ids
    )
    assert listed(
        rejected_df.where("reason = 'unlisted'").select("aoi_id").distinct()
    ) == [(11,)]

"""A reused store produces the same results as a fresh one, without data loss."""

import json
from datetime import date

import pytest

from rainshed import Period
from rainshed.jobs import areas, baselines, products
from tests.comparison import Dataset, assert_results_equal
from tests.odd_world import FARM, make_edge_case_tables
from tests.rows import area, at, listed, polygon, rectangle

YEAR_2020 = Period.years(2020, 2020)
DESERT_POLYGON = polygon(rectangle(20.511, -19.99, 20.512, -19.98))
STEADY_RAIN_POLYGON = polygon(rectangle(20.761, -19.99, 20.762, -19.98))


def make_upload_rows(*features):
    return [
        dict(
            upload_id=1,
            received_at=at("2022-02-01"),
            body=json.dumps({"features": features}),
        )
    ]


def replace_geometries(rows, **geometries):
    return [
        row | {"geometry": geometries.get(f"area_{row['aoi_id']}", row["geometry"])}
        for row in rows
    ]


def query_baselines(dataset, uploaded_sql):
    for name in ("rain_climatology", "forecast_climatology", "forecast_ratio"):
        dataset.expected(name)
    return dataset.selected(
        f"""
        SELECT area_key, baseline, month_no, month_rank, outcome, amount, spread
        FROM {uploaded_sql} AS uploaded(aoi_id, area_key, outcome) JOIN (
            SELECT aoi_id, 'rain', month_no, 0, tp_mean, tp_std FROM rain_climatology
            UNION ALL SELECT aoi_id, 'forecast', init_month, month_rank, tp_mean, tp_std FROM forecast_climatology
            UNION ALL SELECT aoi_id, 'ratio', 0, 0, ratio, NULL FROM forecast_ratio
        ) AS baselines(aoi_id, baseline, month_no, month_rank, amount, spread) USING (aoi_id)"""
    )


def test_uploaded_area_baselines_use_latest_geometry(spark, sample, inputs_of):
    sample.expected("area_upsert")
    uploaded_areas = sample.selected("""
        SELECT row_number() OVER () AS aoi_id, area_key AS properties, (feature -> '$.geometry')::VARCHAR AS geometry,
               feature ->> '$.labels[*]' AS labels
        FROM area_upsert JOIN uploaded_features USING (upload_id, feature_no)""")
    grids = {
        name: sample.expected(name).to_pylist()
        for name in ("grid_cells", "rain_grid", "forecast_grid")
    }
    reference_dataset = Dataset(
        spark, inputs_of(areas=uploaded_areas.to_pylist(), **grids).folder
    )
    uploaded_sql = "(SELECT aoi_id, properties, IF(contains(properties, ':'), 'inserted', 'updated') FROM areas)"
    assert_results_equal(
        sample.actual("changed_area_baselines"),
        query_baselines(reference_dataset, uploaded_sql),
    )


def test_partial_runs_preserve_stored_monthly_events(odd, store, written_plans):
    def read_january_values():
        stored_df = store.read(products.EVENTS).where(
            "aoi_id = 5 AND datetime = '2020-01-01'"
        )
        return [json.loads(row.keyed_values) for row in stored_df.collect()]

    n_events, [full_month] = (
        products.run_precipitation(odd.inputs, store).count(),
        read_january_values(),
    )
    assert full_month.keys() == {"CHIRPS_SPI_actual", "MIXED_SPI", "FORECAST_SPI"}

    six_days = Period(date(2020, 1, 20), date(2020, 1, 25))
    [partial_month] = products.run_precipitation(
        odd.inputs, store, [5], six_days
    ).collect()
    assert partial_month.observed < full_month[
        "CHIRPS_SPI_actual"
    ] and read_january_values() == [full_month]

    written_plans.clear()
    for period in (six_days, YEAR_2020):
        products.run_precipitation(odd.inputs, store, [5], period, ["back-cast"])
    assert "forecast_grid" not in "".join(written_plans)
    assert (
        read_january_values() == [full_month]
        and store.read(products.EVENTS).count() == n_events
    )
    assert listed(
        store.read(products.PARTIAL_MONTH_EVENTS), "first_day", "last_day"
    ) == [(six_days.first, six_days.last)]


def test_moved_areas_match_fresh_store_and_deleted_areas_are_not_scored(
    spark, inputs_of, store
):
    tables = make_edge_case_tables()
    baselines.refresh_baselines(inputs_of(**tables), store)

    remaining = [row for row in tables["areas"] if row["aoi_id"] != 1]
    feature = {"id": 6, "labels": [FARM], "geometry": json.loads(STEADY_RAIN_POLYGON)}
    updated_inputs = inputs_of(
        **tables
        | {
            "areas": replace_geometries(remaining, area_5=DESERT_POLYGON),
            "area_uploads": make_upload_rows(feature),
        }
    )
    areas.merge_uploads(updated_inputs, store)
    merged_inputs = inputs_of(
        **tables
        | {
            "areas": replace_geometries(
                remaining, area_5=DESERT_POLYGON, area_6=STEADY_RAIN_POLYGON
            )
        }
    )
    expected = Dataset(spark, merged_inputs.folder).expected("precipitation_events")
    assert_results_equal(
        products.run_precipitation(updated_inputs, store, reuse_weights=True), expected
    )


def test_refresh_updates_only_uploaded_areas_without_rewriting_other_buckets(
    spark, inputs_of, store
):
    tables = make_edge_case_tables() | {
        "areas": [area(5, DESERT_POLYGON, FARM), area(5000, DESERT_POLYGON, FARM)]
    }
    baselines.refresh_baselines(inputs_of(**tables), store)
    bucketed_tables = areas.AREAS, baselines.CELL_WEIGHTS, baselines.RAIN_NORMALS.table

    def list_other_bucket_folders():
        return [
            folder
            for table in bucketed_tables
            for folder in store.folders(table)
            if folder.endswith("bucket=19")
        ]

    folders_before = list_other_bucket_folders()
    feature = {
        "labels": [FARM],
        "geometry": json.loads(STEADY_RAIN_POLYGON),
        "properties": {"CHIRPS_SPI": 1, "name": "East"},
    }
    inputs = inputs_of(
        **tables
        | {
            "area_uploads": make_upload_rows(
                feature | {"id": 5}, feature, feature | {"labels": []}
            )
        }
    )
    reference_dataset = Dataset(
        spark,
        inputs_of(**tables | {"areas": [area(5, STEADY_RAIN_POLYGON, FARM)]}).folder,
    )
    expected = query_baselines(
        reference_dataset, "(VALUES (5, '5', 'updated'), (5, '1:2', 'inserted'))"
    )
    for _ in range(2):
        assert_results_equal(baselines.refresh_uploaded_areas(inputs, store), expected)
    assert (
        len(folders_before) == len(bucketed_tables)
        and list_other_bucket_folders() == folders_before
    )
    properties = json.loads(
        store.read(areas.AREAS).where("aoi_id = 5").first().properties
    )
    assert properties["name"] == "East" and properties["CHIRPS_SPI"]["mean"]["1"] == 31


def test_areas_are_scored_from_their_own_properties_and_one_month_of_rain(
    inputs_of, store
):
    area_properties = ['{"CHIRPS_SPI": {"std": {"1": 4}, "mean": {"1": 70, "01": 0}}}']
    area_properties += ['{"CHIRPS_SPI": {"std": {"1": 4}, "mean": {"1": "70"}}}', None]
    inputs = inputs_of(
        areas=[
            area(aoi_id, DESERT_POLYGON, FARM, properties=text)
            for aoi_id, text in enumerate(area_properties)
        ],
        grid_cells=[dict(cell_id=1, grid_name="rain", lon=20.525, lat=-19.975)],
        rain_grid=[
            dict(cell_id=1, obs_date=date(2020, 1, day), precip=2.0)
            for day in range(1, 32)
        ],
    )
    events_df = products.run_precipitation_from_properties(
        inputs, store, outputs=["back-cast"]
    )
    assert listed(events_df, "aoi_id", "has_baseline", "observed") == [
        (0, True, pytest.approx((62 - 70) / 4)),
        (1, False, None),
        (2, False, None),
    ]
    assert listed(store.read(areas.SKIPPED_AREAS), "aoi_id", "reason") == [
        (1, "rain_unusable"),
        (2, "rain_absent"),
    ]
    assert store.read(products.EVENTS).count() == 3

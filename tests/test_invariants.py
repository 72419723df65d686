"""Test result invariants and hand-computed cases, independently of the SQL definitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rainshed.operators import farmland, rain, seasons, water
from rainshed.operators.climate import AreaClimate
from tests.comparison import assert_results_equal
from tests.rows import listed


def test_constant_grid_yields_same_constant_daily_rain(odd):
    constant_inputs = odd.inputs.replacing(
        rain_grid=odd.inputs.read("rain_grid").withColumn("precip", F.lit(2.5))
    )
    daily_df = AreaClimate(constant_inputs).from_rain_months(rain.daily_rain)
    assert listed(daily_df.select(F.round("tp", 12)).distinct()) == [(2.5,)]


def test_doubling_rain_doubles_forecast_ratio_and_preserves_spi(odd):
    doubled = odd.inputs.replacing(
        rain_grid=odd.inputs.read("rain_grid").withColumn("precip", F.col("precip") * 2)
    )
    before = AreaClimate(odd.inputs)
    after = AreaClimate(doubled)
    assert_results_equal(
        after.observed_spi().drop("tp"), before.observed_spi().drop("tp")
    )
    expected_df = before.forecast_ratio().selectExpr("aoi_id", "2 * ratio AS ratio")
    assert_results_equal(after.forecast_ratio().select("aoi_id", "ratio"), expected_df)


def test_baseline_spi_has_zero_mean_and_unit_variance(sample):
    scores = sample.actual("observed_spi").to_pandas(date_as_object=False)
    months = scores.month_start.dt
    # Exclude December and January: the sample's baseline for these months includes data from before the scored years.
    baseline = scores[(months.year <= 2019) & months.month.between(2, 11)]
    stats = (
        baseline.groupby(["aoi_id", baseline.month_start.dt.month])
        .spi.agg(["mean", "std"])
        .query("std > 0")
    )
    assert len(stats) > 100
    assert stats["mean"].abs().max() < 1e-9 and (stats["std"] - 1).abs().max() < 1e-9


def test_water_pixel_totals_match_across_events_occurrence_and_bodies(sample):
    totals = [
        sample.actual(name)
        .to_pandas()
        .groupby("aoi_id")[column]
        .sum()
        .loc[lambda sums: sums > 0]
        .to_dict()
        for name, column in (
            ("water_extent_events", "water_pixels"),
            ("water_occurrence", "n_water"),
            ("water_bodies", "n_pixels"),
        )
    ]
    assert totals[0] and totals[0] == totals[1] == totals[2]


def test_rainy_season_spans_year_boundary_and_dry_spell_but_ignores_false_onset(spark):
    def get_precip(day):
        is_wet = date(2018, 11, 10) <= day <= date(2019, 2, 20) and not date(
            2019, 1, 1
        ) <= day <= date(2019, 1, 7)
        return (
            8.0
            if is_wet or day == date(2018, 9, 15)
            else 0.0 if day.month == 7 else 0.25
        )

    days = [date(2018, 7, 1) + timedelta(offset) for offset in range(400)]
    rows = [(1, day, get_precip(day)) for day in days] + [(2, day, 0.0) for day in days]
    stretches_df = rain.cell_stretches(
        spark.createDataFrame(rows, "cell_id bigint, obs_date date, precip double")
    )
    seasons_df = seasons.rainy_seasons(
        rain.assemble_month_rows(stretches_df.withColumnRenamed("cell_id", "aoi_id"))
    )
    season_tp = 96 * 8.0 + 7 * 0.25
    ok_rows = listed(seasons_df.where("status = 'ok'").drop("year_tp", "status"))
    assert ok_rows == [
        (1, days[0], date(2018, 11, 10), date(2019, 2, 20), 103, season_tp, 365)
    ]
    flagged_rows = listed(
        seasons_df.where("status != 'ok'"), "aoi_id", "status", "n_days"
    )
    assert flagged_rows == [
        (1, "partial", 35),
        (2, "no_season", 184),
        (2, "no_season", 216),
    ]


def test_stress_stage_escalates_with_rain_soil_and_vegetation_deficits(spark):
    yearly_values = [
        (2016, 0.5, 0.3, 0.6),
        (2017, -1.0, None, 0.6),
        (2018, -1.5, 0.1, 0.6),
        (2019, -2.0, 0.3, 0.2),
    ]
    panel = spark.createDataFrame(
        [
            (aoi_id, date(year, 3, 1), *values)
            for aoi_id in (1, 2)
            for year, *values in yearly_values
        ],
        "aoi_id bigint, month_start date, spi double, soil_moisture double, ndvi double",
    )
    areas = spark.createDataFrame(
        [(1, ["agricultural_area"]), (2, ["basin"])],
        "aoi_id bigint, labels array<string>",
    )
    stages = listed(
        farmland.classify_stress_stages(panel, areas).selectExpr(
            "aoi_id", "year(month_start)", "stage"
        )
    )
    assert stages == [(1, 2017, "watch"), (1, 2018, "warning"), (1, 2019, "alert")]


def test_water_trend_excludes_low_coverage_images(spark):
    images = [
        (2008, 100, 80),
        (2012, 90, 54),
        (2014, 50, 50),
        (2016, 100, 40),
        (2017, 0, 0),
    ]
    events_df = spark.createDataFrame(
        [
            (1, "landsat", date(year, 1, 1), n_observed, n_water)
            for year, n_observed, n_water in images
        ],
        "aoi_id bigint, constellation string, event_date date, seen_pixels bigint, water_pixels bigint",
    )
    assert listed(water.compute_trends(events_df), "n_scenes", "share_per_year") == [
        (3, pytest.approx(-0.05))
    ]

"""Small test cases with hand-computed expected results."""

from datetime import date, timedelta

from pytest import approx

from rainshed import plans
from rainshed.functions.numbers import repeatable_sum
from rainshed.models import calibration
from rainshed.operators import (
    drought,
    extremes,
    farmland,
    rain,
    seasons,
    spi,
    vegetation,
    verification,
    water,
)
from rainshed.operators.scenes import Search
from rainshed.operators.shapes import parse_shapes
from tests.odd_world import BASIN, FARM
from tests.rows import area, listed, polygon, rectangle


def month(number, year=2020):
    return date(year, number, 1)


def rain_months(spark, precip_by_area):
    rows = [
        (aoi_id, month(1) + timedelta(offset), mm)
        for aoi_id, daily in precip_by_area.items()
        for offset, mm in enumerate(daily)
    ]
    grid_df = spark.createDataFrame(
        rows, "cell_id bigint, obs_date date, precip double"
    )
    return rain.assemble_month_rows(
        rain.cell_stretches(grid_df), "cell_id"
    ).withColumnRenamed("cell_id", "aoi_id")


def create_single_area_df(spark, columns_ddl, rows):
    return spark.createDataFrame(
        [(1, *row) for row in rows], f"aoi_id bigint, {columns_ddl}"
    )


def test_missing_month_or_null_spi_ends_drought_spell(spark):
    scores = {
        month(12, 2019): -1.0,
        month(1): -2.5,
        month(2): None,
        month(3): -1.5,
        month(5): -1.25,
        month(6): -0.99,
    }
    assert listed(
        drought.find_drought_spells(
            create_single_area_df(spark, "month_start date, spi double", scores.items())
        )
    ) == [
        (1, month(12, 2019), month(1), 2, 3.5, -2.5),
        (1, month(3), month(3), 1, 1.5, -1.5),
        (1, month(5), month(5), 1, 1.25, -1.25),
    ]


def test_missing_day_breaks_dry_spell_and_five_day_window(spark):
    daily_precip = [0.0, 0.5, 0.0, 1.0, 4.0, 0.0, 0.0, None, 0.0, 0.0, 30.0]
    assert listed(extremes.yearly_extremes(rain_months(spark, {1: daily_precip}))) == [
        (1, 2020, 10, 3, 3, 30.0, 5.5)
    ]


def test_rolling_totals_require_consecutive_months(spark):
    monthly_df = create_single_area_df(
        spark,
        "month_start date, tp double",
        [(month(n), float(n)) for n in (1, 2, 3, 4, 6, 7, 8)],
    )
    assert listed(spi.rolling_totals(monthly_df), "month_start", "tp") == [
        (month(3), 6),
        (month(4), 9),
        (month(8), 21),
    ]


def test_ten_day_series_linearly_interpolates_short_gaps(spark):
    observations = [
        (month(1), 1, 0.1),
        (month(1), 3, 0.5),
        (date(2020, 1, 26), 2, 0.9),
        (month(6), 1, 0.2),
    ]
    series_df = vegetation.fill_gaps(
        create_single_area_df(
            spark, "event_date date, n_pixels int, mean_value double", observations
        )
    )
    assert listed(series_df, "series_date", "ndvi", "gap_days") == [
        (month(1), approx(0.4), 0),
        (date(2020, 1, 11), approx(0.6), 25),
        (date(2020, 1, 21), approx(0.8), 25),
        (month(6), approx(0.2), 0),
    ]


def test_calibration_fits_linear_model_and_clips_negative_rainfall(spark):
    forecast_tp = {
        month(1, 2017): 10.0,
        month(1, 2018): 20.0,
        month(1, 2019): 40.0,
        month(1): 30.0,
        month(2): 1.0,
    }
    runs = [(start, start, 1, mm) for start, mm in forecast_tp.items()]
    forecasts_df = create_single_area_df(
        spark, "init_date date, valid_month date, month_rank int, tp double", runs
    )
    observations = [
        (start, 31, 2 * mm - 5 if start.year < 2020 else 999.0)
        for start, mm in forecast_tp.items()
    ]
    regressions_df = calibration.fit_linear_regressions(
        forecasts_df,
        create_single_area_df(
            spark, "month_start date, n_days int, tp double", observations
        ),
    )
    assert listed(
        calibration.calibrate(forecasts_df, regressions_df), "n_pairs", "calibrated_tp"
    ) == [(3, 0), (3, approx(55))]


def test_reliability_uses_leave_one_year_out_climatology_for_all_years(spark):
    """Thresholds of 25, 20 and 15 give probabilities of 1, 1/2 and 0; the 2020 and 2021 months are observed as dry."""
    years = [
        (month(1, 2019), [2.0, 18.0], 90.0),
        (month(1), [19.0, 21.0], 30.0),
        (month(1, 2021), [16.0, 44.0], 0.0),
    ]
    runs = [(start, start, 1, sum(totals) / 2, totals) for start, totals, _ in years]
    runs = create_single_area_df(
        spark,
        "init_date date, valid_month date, month_rank int, tp double, totals array<double>",
        runs,
    )
    observed_df = create_single_area_df(
        spark,
        "month_start date, n_days int, tp double",
        [(start, 31, mm) for start, _, mm in years],
    )
    reliability_df = verification.compute_reliability(
        verification.held_out_odds(runs), verification.held_out_outcomes(observed_df)
    )
    assert listed(reliability_df, "from_percent", "dry_share", "brier_score") == [
        (0, 1, 1),
        (40, 1, 0.25),
        (80, 0, 1),
    ]


def test_basin_exposure_weights_fields_by_surface_area(spark, inputs_of):
    field_rings = {
        1: rectangle(1, 1, 2, 2),
        2: rectangle(3, 1, 6, 2),
        3: rectangle(20, 1, 21, 2),
    }
    rows = [area(aoi_id, polygon(ring), FARM) for aoi_id, ring in field_rings.items()]
    shapes_df = parse_shapes(
        inputs_of(areas=[*rows, area(9, polygon(rectangle(0, 0, 7, 3)), BASIN)]).read(
            "areas"
        )
    )
    scores = [
        (1, month(1), -2.0, "ok"),
        (2, month(1), 1.0, "ok"),
        (3, month(1), -3.0, "ok"),
    ]
    observed_df = spark.createDataFrame(
        scores, "aoi_id bigint, month_start date, spi double, status string"
    )
    assert listed(farmland.basin_exposure(observed_df, shapes_df)) == [
        (9, month(1), 2, 1, 0.25, 0.25)
    ]


def test_stress_is_unknown_when_soil_moisture_and_ndvi_are_null(spark, inputs_of):
    baseline_rows = [(month(number, 2019), 0.0, 0.5, 0.5) for number in (1, 2, 3, 4)]
    observations = [(None, None), (0.6, 0.6), (0.1, 0.6), (None, 0.1)]
    drought_rows = [
        (month(number), -2.0, *moisture_and_ndvi)
        for number, moisture_and_ndvi in enumerate(observations, 1)
    ]
    panel_df = create_single_area_df(
        spark,
        "month_start date, spi double, soil_moisture double, ndvi double",
        baseline_rows + drought_rows,
    )
    stages_df = farmland.classify_stress_stages(
        panel_df, inputs_of(areas=[area(1, None, FARM)]).read("areas")
    )
    assert [stage for _, stage in listed(stages_df, "month_start", "stage")] == [
        "unknown",
        "watch",
        "warning",
        "alert",
    ]


def test_rainy_seasons_returns_one_row_per_year_regardless_of_status(spark):
    full_year = [0.0] * 100 + [5.0] * 20 + [0.0] * 246
    precip_by_area = {1: full_year, 2: [0.0, 9.0, None, 9.0, 0.0], 3: [1.0], 4: [None]}
    seasons_df = seasons.rainy_seasons(rain_months(spark, precip_by_area))
    assert listed(
        seasons_df, "aoi_id", "status", "n_days", "length_days", "season_tp"
    ) == [
        (1, "ok", 366, 20, 100),
        (2, "partial", 4, 3, 18),
        (3, "no_season", 1, None, None),
        (4, "no_data", 0, None, None),
    ]


def test_water_trends_apply_coverage_threshold_per_constellation(spark):
    images = [("fine", 100, 50), ("fine", 89, 0), ("coarse", 10, 2), ("blank", 0, 0)]
    columns_ddl = (
        "event_date date, constellation string, seen_pixels bigint, water_pixels bigint"
    )
    trends_df = water.compute_trends(
        create_single_area_df(
            spark, columns_ddl, [(month(1), *image) for image in images]
        )
    )
    expected = [("blank", 0, 1, None), ("coarse", 1, 0, 0.2), ("fine", 1, 1, 0.5)]
    assert (
        listed(trends_df, "constellation", "n_scenes", "n_left_out", "mean_share")
        == expected
    )


def test_ensemble_member_is_dropped_only_if_exactly_constant(spark, inputs_of):
    totals_by_member = {
        0: (1000.0, 1000.0),
        1: (1000.0, 1000.0 + 5e-12),
        2: (0.0, 10.0),
    }
    inputs = inputs_of(
        areas=[area(1, polygon(rectangle(0.1, 0.1, 0.11, 0.11)), FARM)],
        grid_cells=[dict(cell_id=1, grid_name="forecast", lon=0.125, lat=0.125)],
        forecast_grid=[
            dict(
                cell_id=1,
                init_date=month(1),
                member_no=member_no,
                step_days=step,
                tp=tp,
            )
            for member_no, totals in totals_by_member.items()
            for step, tp in enumerate(totals)
        ],
    )
    assert listed(
        plans.forecast.ensemble_mean_rain(spark, inputs.folder), "n_members", "tp"
    ) == [(2, approx(5))]


def test_repeatable_sum_is_order_independent(spark):
    values_df = (
        spark.range(4000)
        .selectExpr("id % 8 AS copy", "exp(sin(id DIV 8) * 20 - 14) AS value")
        .orderBy("copy")
    )
    reordered_df = values_df.selectExpr("*", "hash(copy, value) AS place").orderBy(
        "place"
    )
    sums_df = reordered_df.groupBy("copy").agg(
        repeatable_sum(reordered_df["value"]).alias("sum")
    )
    assert len(set(listed(sums_df, "sum"))) == 1


def test_search_ignores_params_of_wrong_type():
    params = '{"max_items": -1, "query": {"eo:cloud_cover": {"gte": true, "lte": 10}, "platform": {"in": "x"}}}'
    assert Search.from_params("any", params) == Search("any", max_cloud=10)

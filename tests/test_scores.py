"""Unit tests for scoring rules and forecast steps, using hand-written inputs."""

import math
from datetime import date

import pytest

from rainshed import Period
from rainshed.functions.scores import (
    average_scores,
    sanitise_score,
    raw_z_score,
    score_status,
)
from rainshed.operators import forecast, rain
from rainshed.operators.zones import Zones
from tests.rows import listed

INIT_DATE = date(2020, 1, 1)
GRID_SCHEMA = "cell_id bigint, init_date date, member_no int, step_days int, tp double"
WEIGHTS_SCHEMA = "aoi_id bigint, cell_id bigint, weight double"


@pytest.mark.parametrize(
    ("tp", "mean", "std", "spi", "status"),
    [
        (12.0, 10.0, 2.0, 1.0, "ok"),
        (10 + 1e-10, 10.0, 2.0, 0.0, "ok"),
        (5.0, 0.0, 0.0, 999.0, "capped"),
        (0.0, -1.0, 0.0, None, "infinite"),
        (1.0, 3.0, 0.0, None, "infinite"),
        (0.0, 0.0, 0.0, 0.0, "ok"),
        (3.0, 3.0, 0.0, None, "missing"),
        (0.0, None, None, 0.0, "ok"),
        (4.0, None, None, None, "missing"),
        (4.0, 2.0, None, None, "missing"),
    ],
)
def test_sanitised_score_and_status(spark, tp, mean, std, spi, status):
    df = spark.createDataFrame([(tp, mean, std)], "tp double, mean double, std double")
    score = raw_z_score(df["tp"], df["mean"], df["std"])
    assert listed(
        df.select(sanitise_score(score, df["tp"]), score_status(score, df["tp"]))
    ) == [(spi, status)]


@pytest.mark.parametrize(
    ("first", "second", "blended"),
    [
        (1.0, 3.0, 2.0),
        (None, 4.0, 2.0),
        (None, None, 0.0),
        (math.inf, 1.0, math.inf),
        (math.inf, -math.inf, None),
    ],
)
def test_average_scores(spark, first, second, blended):
    df = spark.createDataFrame([(first, second)], "a double, b double")
    assert listed(df.select(average_scores(df["a"], df["b"]))) == [(blended,)]


def compute_member_increments(grid_df, weights_df):
    return forecast.member_increments(
        forecast.MEMBER_PACKING.area_means(
            forecast.pack_cell_steps(grid_df).join(weights_df, "cell_id")
        )
    )


@pytest.mark.parametrize(
    ("totals", "increments", "dropped"),
    [
        ({1: 2.0, 2: 2.0, 3: 5.0, 4: 9.0}, [2, 0, 3, 4], False),
        ({-1: 50.0, 0: 1.0, 1: 2.0, 8: 2.0}, [1, 0], False),
        ({1: 1.0, 2: math.nan, 3: 4.0, 4: 3.0}, [1, None, None, -1], False),
        ({1: 0.0, 2: 0.0}, [0, 0], True),
        ({0: 1.5, 1: 1.5, 2: 1.5}, [0, 0], True),
        ({1: 1.5, 2: 1.5}, [1.5, 0], False),
        ({1: 0.0, 2: None}, [0, None], False),
        ({0: None, 1: 0.0}, [None], False),
    ],
)
def test_member_increments(spark, totals, increments, dropped):
    grid_df = spark.createDataFrame(
        [(1, INIT_DATE, 0, step, total) for step, total in totals.items()], GRID_SCHEMA
    )
    steps_df = compute_member_increments(
        grid_df, spark.createDataFrame([(9, 1, 0.5)], WEIGHTS_SCHEMA)
    )
    assert [
        row[1:] for row in listed(steps_df, "step_days", "increment", "dropped")
    ] == [(n, dropped) for n in increments]


def test_constant_member_is_dropped_regardless_of_summation_order(spark):
    grid_df = spark.range(2_000 * 6).selectExpr(
        "id % 2000 AS cell_id",
        "DATE'2020-01-01' AS init_date",
        "0 AS member_no",
        "int(id DIV 2000) AS step_days",
        "sqrt(id % 2000) AS tp",
    )
    weights_df = spark.range(2_000).selectExpr(
        "9L AS aoi_id", "id AS cell_id", "1 / (id + 1) AS weight"
    )
    steps_df = compute_member_increments(
        grid_df.repartition(7, "cell_id", "step_days"), weights_df
    )
    assert listed(steps_df, "dropped") == [(True,)] * 5


def test_members_stay_distinct_with_extreme_ids_and_missing_steps(spark):
    members = [-(2**31), -9, -1, *range(51), 2**31 - 1]
    member_steps = [
        (member, step) for member in members for step in (1, 2, 3) if step != member % 5
    ]
    grid_df = spark.createDataFrame(
        [
            (1, INIT_DATE, member, step, float(step * (member % 4)))
            for member, step in member_steps
        ],
        GRID_SCHEMA,
    )
    steps_df = compute_member_increments(
        grid_df, spark.createDataFrame([(9, 1, 1.0)], WEIGHTS_SCHEMA)
    )
    expected = [
        (
            member,
            step,
            (2 if 1 < step == member % 5 + 1 else 1) * (member % 4),
            member % 4 == 0,
        )
        for member, step in member_steps
    ]
    assert (
        listed(steps_df, "member_no", "step_days", "increment", "dropped") == expected
    )
    valid_increments = [
        increment
        for _, step, increment, dropped in expected
        if step == 2 and not dropped
    ]
    mean = listed(
        forecast.ensemble_mean(steps_df).where("step_days = 2"), "tp", "n_members"
    )
    assert mean == [
        (sum(valid_increments) / len(valid_increments), len(valid_increments))
    ]


def test_daily_mean_uses_only_cells_with_valid_observations(spark):
    observations = [
        (1, 1, 2.0),
        (2, 1, 6.0),
        (2, 1, 6.0),
        (1, 12, math.nan),
        (2, 12, 1.0),
        (1, 31, 10.0),
        (1, 13, None),
    ]
    rows = [
        (cell, INIT_DATE.replace(day=day), value) for cell, day, value in observations
    ]
    grid_df = spark.createDataFrame(
        rows, "cell_id bigint, obs_date date, precip double"
    )
    weights_df = spark.createDataFrame([(9, 1, 0.75), (9, 2, 0.25)], WEIGHTS_SCHEMA)
    months_df = rain.aggregate_area_months(
        rain.cell_stretches(grid_df).join(weights_df, "cell_id")
    )
    daily = [
        (day.day, *rest)
        for day, *rest in listed(
            rain.daily_rain(months_df), "obs_date", "tp", "n_cells"
        )
    ]
    assert daily == [(1, 3.0, 2), (12, 1.0, 1), (13, None, 0), (31, 10.0, 1)]
    assert listed(rain.monthly_totals(months_df)) == [(9, INIT_DATE, 14.0, 4.0, 3)]


def test_areas_within_one_cell_share_a_zone(spark):
    weights_df = spark.createDataFrame(
        [(5, 1, 0.1), (3, 1, 0.2), (4, 1, 0.3), (4, 2, 0.4)], WEIGHTS_SCHEMA
    )
    zones = Zones.on_grid("rain", weights_df.selectExpr("*", "'rain' AS grid_name"))
    assert listed(zones.members) == [(3, 3), (4, 4), (5, 3)]
    assert listed(zones.cells, "aoi_id", "cell_id", "weight") == [
        (3, 1, 1.0),
        (4, 1, 0.3),
        (4, 2, 0.4),
    ]


def test_period():
    assert Period(date(2020, 1, 5), date(2020, 2, 3)).whole_months() == Period(
        INIT_DATE, date(2020, 2, 29)
    )
    assert Period.years(2000, 2001).spanning(Period.years(1990, 1991)) == Period.years(
        1990, 2001
    )
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2020, 1, 2), INIT_DATE)

"""Test trained models against NumPy reference implementations and held-out labels."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from rainshed.jobs import products, water_models
from rainshed.models.outlook import fit_outlook
from rainshed.models import regimes
from rainshed.models.regimes import cluster_profiles
from rainshed.models.segmentation import SegmentationNetwork, train_network
from rainshed.models.water_classifier import (
    WaterClassifier,
    split_patches,
    train_classifier,
)
from rainshed.operators.moisture import retrieve_moisture
from rainshed.operators.patches import filter_usable_patches
from rainshed.operators.predictors import PatchPredictor, PixelRule
from tests.comparison import assert_results_equal
from tests.rows import at, listed

SMALL_PATCH = dict(
    aoi_id=1, resolution_m=10, patch_row=0, patch_col=0, patch_size=2, height=2, width=2
)


def split(inputs):
    return split_patches(
        filter_usable_patches(inputs.read("scene_patches")), inputs.read("scenes")
    )


def compute_error_rate(predictor, patches_df):
    predictions_df = predictor(patches_df).where(
        "green + red + nir != 0 AND get(water_label, position) IN (0, 1)"
    )
    return predictions_df.selectExpr(
        "avg(int(is_water != (water_label[position] = 1)))"
    ).first()[0]


def test_outlook_matches_logistic_regression_fitted_by_newtons_method(dataset):
    observed, forecast = (
        dataset.expected(name).to_pandas(date_as_object=False).query("status == 'ok'")
        for name in ("observed_spi", "forecast_spi")
    )
    lagged = observed.assign(
        init_date=observed.month_start,
        valid_month=observed.month_start + pd.DateOffset(months=1),
    )
    examples = lagged.merge(forecast, on=["aoi_id", "init_date", "valid_month"]).merge(
        observed.rename(columns={"month_start": "valid_month"}),
        on=["aoi_id", "valid_month"],
        how="left",
    )
    features = np.column_stack(
        [np.ones(len(examples)), examples[["spi_x", "spi_y"]].clip(-4, 4)]
    )
    is_holdout = (examples.valid_month.dt.year >= 2020).to_numpy()
    is_training = ~is_holdout & examples.spi.notna().to_numpy()
    x = features[is_training]
    y = (examples.spi.round(6) <= -1).to_numpy()[is_training]
    if len(set(y)) == 2:
        weights = np.zeros(3)
        penalty = np.diag([0, 0.01, 0.01])
        for _ in range(25):
            probability = 1 / (1 + np.exp(-x @ weights))
            hessian = x.T * (probability * (1 - probability)) @ x / len(y) + penalty
            weights -= np.linalg.solve(
                hessian, x.T @ (probability - y) / len(y) + penalty @ weights
            )
        examples["chance"] = 1 / (1 + np.exp(-features @ weights))
    else:
        examples["chance"] = float(y[0])

    expected = {
        (row.aoi_id, row.valid_month.date()): row.chance
        for row in examples[is_holdout].itertuples()
    }
    rows = dataset.actual("drought_outlook_model").to_pylist()
    assert len(rows) == len(expected) > 0
    assert {
        (row["aoi_id"], row["target_month"]): row["drought_chance"] for row in rows
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "chance"), [([], None), ([0.0, 0.0], 0.0), ([1.0], 1.0)]
)
def test_outlook_handles_empty_or_single_class_training_data(spark, labels, chance):
    rows = [(0.5, -1.0, label) for label in labels]
    training_df = spark.createDataFrame(
        rows, "observed double, forecast double, label double"
    )
    assert listed(spark.range(1).select(fit_outlook(training_df))) == [(chance,)]


def assert_good_clusters(profiles, result):
    clusters = result["cluster_no"].to_numpy()
    assert set(clusters) <= set(range(6))

    def get_sq_distances(labels):
        return {
            label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for label in set(labels)
        }

    def get_sq_errors(labels):
        sq_distances = get_sq_distances(labels)
        return np.array([sq_distances[label][i] for i, label in enumerate(labels)])

    sq_errors = get_sq_errors(clusters)
    assert result["squared_distance"].to_numpy() == pytest.approx(sq_errors, abs=1e-10)
    assert (
        np.mean(
            sq_errors
            <= np.min(list(get_sq_distances(clusters).values()), axis=0) + 1e-9
        )
        >= 0.95
    )
    assert sq_errors.sum() <= get_sq_errors(profiles.argmax(axis=1) // 2).sum() + 1e-9


def test_rain_regimes(sample):
    means = (
        sample.expected("rain_climatology")
        .to_pandas()
        .pivot(index="aoi_id", columns="month_no", values="tp_mean")
    )
    means = means.dropna().loc[lambda df: df.sum(axis=1) > 0]
    result = sample.actual("rain_regime_clusters").sort_by("aoi_id")
    assert result["aoi_id"].to_pylist() == list(means.index)
    assert result["annual_tp"].to_numpy() == pytest.approx(means.sum(axis=1).to_numpy())
    assert_good_clusters(means.div(means.sum(axis=1), axis=0).to_numpy(), result)


def test_clustering_converges_deterministically_on_poorly_separated_profiles(
    spark, monkeypatch
):
    profiles = np.random.default_rng(0).dirichlet(np.linspace(1, 3, 12), 300)
    profiles_df = spark.createDataFrame(
        [(aoi_id, 1.0, profile) for aoi_id, profile in enumerate(profiles.tolist())],
        "aoi_id bigint, annual_tp double, profile array<double>",
    )
    result = cluster_profiles(profiles_df).toArrow().sort_by("aoi_id")
    assert_good_clusters(profiles, result)
    assert_results_equal(cluster_profiles(profiles_df.repartition(3)), result)
    monkeypatch.setattr(regimes, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="nearer to another cluster"):
        cluster_profiles(profiles_df)


def test_stored_classifier_outperforms_rule_on_holdout_and_runs_in_water_job(
    sample, store
):
    predictions_df = water_models.learn_water_classifier(sample.inputs, store)
    predictor = water_models.load_classifier(store).predictor()
    _, holdout_df = split(sample.inputs)
    assert compute_error_rate(predictor, holdout_df) < compute_error_rate(
        PixelRule(), holdout_df
    )
    assert_results_equal(
        predictions_df, sample.actual("water_pixel_classifier"), tolerance=0
    )

    events = products.run_water(sample.inputs, store, predictor=predictor).toArrow()
    rule_events = sample.expected("water_extent_events")
    assert_results_equal(events.drop("water_pixels"), rule_events.drop("water_pixels"))
    assert (
        events["water_pixels"].to_numpy().sum()
        > rule_events["water_pixels"].to_numpy().sum()
    )


def test_classifier_scores_exactly_the_holdout_pixels_with_all_bands(dataset):
    scenes = dataset.expected("scenes").select(["scene_id", "acquired_at"]).to_pandas()
    holdout_ids = scenes.scene_id[scenes.acquired_at >= at("2020-07-01T00:00")]
    pixels = dataset.expected("patch_mosaic").to_pandas()
    bands = pixels[["green", "red", "nir"]]
    expected = pixels[
        pixels.scene_id.isin(holdout_ids)
        & bands.notna().all(axis=1)
        & bands.any(axis=1)
    ]
    result = dataset.actual("water_pixel_classifier").to_pandas()
    key_columns = list(result.columns[:6])
    assert sorted(result[key_columns].to_numpy().tolist()) == sorted(
        expected[key_columns].to_numpy().tolist()
    )
    assert result.water_score.between(0, 1).all()
    assert (result.is_water == (result.water_score >= 0.5)).all()


def test_models_fall_back_to_rule_when_only_holdout_has_water_labels(inputs_of):
    bands = dict(green=[501, 500, 100, 900], red=[1] * 4, nir=[500] * 4)
    inputs = inputs_of(
        scenes=[
            dict(scene_id=1, acquired_at=at("2020-06-30T23:59")),
            dict(scene_id=2, acquired_at=at("2020-07-01")),
        ],
        scene_patches=[
            dict(scene_id=n, water_label=[n - 1] * 4, **SMALL_PATCH, **bands)
            for n in (1, 2)
        ],
    )
    training_df, holdout_df = split(inputs)
    assert train_classifier(training_df) == WaterClassifier()
    assert train_network(training_df) == SegmentationNetwork.from_rule()
    for predictor in (
        WaterClassifier().predictor(),
        PatchPredictor(SegmentationNetwork.from_rule()),
    ):
        assert listed(predictor(holdout_df), "position", "is_water") == list(
            enumerate([True, False, False, True])
        )


def test_stored_network_outperforms_rule_on_holdout(sample, store):
    events_df = water_models.run_segmentation(sample.inputs, store)
    assert_results_equal(
        events_df.drop("water_pixels"),
        sample.expected("water_extent_events").drop("water_pixels"),
    )
    assert events_df.where("water_pixels > seen_pixels").isEmpty()
    _, holdout_df = split(sample.inputs)
    assert compute_error_rate(
        PatchPredictor(water_models.load_network(store)), holdout_df
    ) < compute_error_rate(PixelRule(), holdout_df)


@pytest.fixture
def radar(spark):
    """Return three passes per orbit direction over soil, rock and no-data pixels; descending is 10 dB higher."""
    passes = product([("ascending", 0), ("descending", 10)], [0, 5, 10])
    rows = [
        (
            scene_id,
            date(2020, 1, 1 + scene_id),
            orbit,
            [-20.0 + offset + wetness, -5.0 + offset, None, float("nan")],
        )
        for scene_id, ((orbit, offset), wetness) in enumerate(passes)
    ]
    schema = "scene_id bigint, event_date date, orbit_state string, backscatter array<double>"
    layout_exprs = (f"{value} AS {name}" for name, value in SMALL_PATCH.items())
    return filter_usable_patches(
        spark.createDataFrame(rows * 2, schema).selectExpr("*", *layout_exprs)
    )


@pytest.mark.parametrize(
    ("orbit", "soil", "rock"),
    [
        ("each", [0, 0.5, 1, 0, 0.5, 1], [None] * 6),
        ("descending", [0, 0.5, 1], [None] * 3),
        ("all", [0, 0.25, 0.5, 0.5, 0.75, 1], [0, 0, 0, 1, 1, 1]),
    ],
)
def test_moisture_is_min_max_scaled_per_pixel(radar, orbit, soil, rock):
    readings = listed(
        retrieve_moisture(radar, orbit), "y", "x", "scene_id", "relative_moisture"
    )
    assert [reading[-1] for reading in readings] == soil + rock


def test_retrieve_moisture_rejects_unknown_orbit(radar):
    with pytest.raises(ValueError, match="sideways"):
        retrieve_moisture(radar, "sideways")

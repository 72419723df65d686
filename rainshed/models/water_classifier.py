"""A per-pixel water classifier trained on hand-labelled patches."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import utc_date
from rainshed.functions.numbers import clamp, logistic, coalesce_zero
from rainshed.functions.spectra import (
    BANDS,
    REFLECTANCE_SCALE,
    green_over_nir,
    has_all_bands,
    vegetation_index,
    water_index,
)
from rainshed.operators.patches import PATCH_KEY, deduplicate_patches, pixels
from rainshed.operators.predictors import PixelRule
from rainshed.session import materialize

# Labelled scenes acquired before this date are used for training; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2020, 7, 1)
REGULARISATION = 1e-6
# Weights are rounded to this many decimals so that floating-point summation order cannot change a score.
WEIGHT_DECIMALS = 6


def _build_features() -> dict[str, Column]:
    return {
        **{band: F.col(band) / REFLECTANCE_SCALE for band in BANDS},
        "ndwi": clamp(coalesce_zero(water_index()), -1.0, 1.0),
        "ndvi": clamp(coalesce_zero(vegetation_index()), -1.0, 1.0),
        "green_over_nir": green_over_nir().cast("double"),
    }


@dataclass(frozen=True)
class WaterClassifier:
    """Logistic regression on a pixel's bands and spectral indices. Without weights, uses the green > NIR baseline."""

    intercept: float = 0.0
    weights: dict[str, float] | None = None

    def score(self) -> Column:
        """Return a pixel's water score, from 0 to 1."""
        if not self.weights:
            return green_over_nir().cast("double")
        return logistic(
            self.intercept,
            self.weights.values(),
            map(_build_features().get, self.weights),
        )

    def is_water(self) -> Column:
        """Predict whether a pixel is water, falling back to the baseline if a band is missing."""
        return F.coalesce(self.score() >= 0.5, green_over_nir())

    def predictor(self) -> PixelRule:
        """Wrap the model as a predictor for the water job."""
        return PixelRule(self.is_water())


def split_patches(
    patches: DataFrame, scenes: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated training patches (labelled, before the cutoff) and holdout patches (optical, on or after)."""
    is_before_cutoff = utc_date(F.col("acquired_at")) < cutoff
    training = patches.where("water_label IS NOT NULL").join(
        scenes.where(is_before_cutoff), "scene_id", "semi"
    )
    holdout = patches.where("green IS NOT NULL").join(
        scenes.where(~is_before_cutoff), "scene_id", "semi"
    )
    return deduplicate_patches(training), deduplicate_patches(holdout)


def extract_labelled_pixels(patches: DataFrame) -> DataFrame:
    """Return the pixels that have all bands and a manually annotated ``label`` of 0 or 1."""
    labelled = pixels(patches).withColumn(
        "label", F.get("water_label", "position").cast("double")
    )
    return labelled.where(has_all_bands() & F.col("label").isin(0.0, 1.0))


def has_both_classes(examples: DataFrame) -> bool:
    """Check whether the examples include both water and land labels, as training requires."""
    return examples.select("label").distinct().count() == 2


def train_classifier(patches: DataFrame) -> WaterClassifier:
    """Fit the model on all labelled pixels. Return the baseline instead if it has a lower training error."""
    examples = materialize(extract_labelled_pixels(patches).select(*BANDS, "label"))
    baseline = WaterClassifier()
    if not has_both_classes(examples):
        return baseline
    features = _build_features()
    estimator = GeneralizedLinearRegression(family="binomial", regParam=REGULARISATION)
    fitted = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features.values())))
    )
    weights = fitted.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    model = WaterClassifier(
        round(fitted.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )
    error_counts = (
        F.count_if(candidate.is_water() != (F.col("label") == 1))
        for candidate in (model, baseline)
    )
    model_errors, baseline_errors = examples.agg(*error_counts).first()
    return model if model_errors <= baseline_errors else baseline


def classify_pixels(patches: DataFrame, model: WaterClassifier) -> DataFrame:
    """Compute ``water_score`` and ``is_water`` for each pixel that has all bands."""
    scored = (
        pixels(patches)
        .where(has_all_bands())
        .select(*PATCH_KEY, "y", "x", model.score().alias("water_score"))
    )
    return scored.withColumn("is_water", F.col("water_score") >= 0.5)

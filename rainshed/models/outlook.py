"""Predict next month's drought probability from the current month's observed SPI and the forecast SPI."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.numbers import clamp, logistic
from rainshed.functions.scores import in_drought
from rainshed.session import materialize

FIRST_PREDICTED_MONTH = date(2020, 1, 1)
# Clamp SPI scores to this magnitude so that outliers from arid areas don't dominate the fit.
SCORE_LIMIT = 4
# L2 penalty: MLlib minimises mean log loss + 0.5 * REGULARISATION * sum of squared weights.
REGULARISATION = 0.01
_FEATURE_COLUMNS = ["observed", "forecast"]


def build_outlook_examples(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build the observed and forecast SPI features per area and target month, with the drought ``label`` if known."""
    join_keys = ["aoi_id", "target_month"]
    clamped_spi = clamp(F.col("spi"), -SCORE_LIMIT, SCORE_LIMIT)
    valid_observed = observed.where("status = 'ok'")
    next_month_forecast = forecast.where(
        "status = 'ok' AND valid_month = add_months(init_date, 1)"
    )
    observed_features = valid_observed.select(
        "aoi_id", F.add_months("month_start", 1), clamped_spi
    ).toDF(*join_keys, "observed")
    forecast_features = next_month_forecast.select(
        "aoi_id", "valid_month", clamped_spi
    ).toDF(*join_keys, "forecast")
    labels = valid_observed.select(
        "aoi_id", "month_start", in_drought(F.col("spi")).cast("double")
    ).toDF(*join_keys, "label")
    return observed_features.join(forecast_features, join_keys).join(
        labels, join_keys, "left"
    )


def fit_outlook(training_examples: DataFrame) -> Column:
    """Fit a single logistic regression across all areas and return a column expression for drought probability."""
    min_label, max_label = training_examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label).cast("double")
    estimator = LogisticRegression(
        regParam=REGULARISATION, standardization=False, tol=1e-13, maxIter=200
    )
    model = estimator.fit(
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
            training_examples
        )
    )
    return logistic(
        model.intercept,
        model.coefficients.toArray().tolist(),
        map(F.col, _FEATURE_COLUMNS),
    )


def predict_drought_probabilities(
    observed: DataFrame, forecast: DataFrame, first_month: date = FIRST_PREDICTED_MONTH
) -> DataFrame:
    """Train on target months before ``first_month`` and predict drought probability from that month onwards."""
    examples = materialize(build_outlook_examples(observed, forecast))
    in_prediction_period = F.col("target_month") >= first_month
    probability = fit_outlook(
        examples.where(~in_prediction_period).where("label IS NOT NULL")
    )
    return examples.where(in_prediction_period).select(
        "aoi_id", "target_month", probability.alias("drought_chance")
    )

"""A small convolutional network that segments water using each pixel's 3x3 neighbourhood."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import add_columns_without_inlining
from rainshed.functions.numbers import clamp, coalesce_zero
from rainshed.functions.spectra import BANDS
from rainshed.models.water_classifier import has_both_classes, extract_labelled_pixels
from rainshed.operators.patches import PATCH_KEY
from rainshed.operators.predictors import neighbourhoods
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

N_INPUTS = 9 * len(BANDS)
N_FILTERS = 6
# Input bands are normalised as (value - centre) / scale; missing values are then filled with 0.
BAND_CENTRE = 1_500
BAND_SCALE = 1_000


@dataclass(frozen=True)
class SegmentationNetwork:
    """A patch model: a 3x3 convolution over all bands, a sigmoid activation and a linear output layer.

    ``filters`` has one row of weights per input, ordered by band and then in row-major order.
    ``votes`` and ``vote_bias`` are the weights and bias of the output layer.
    """

    filters: list[list[float]]
    filter_biases: list[float]
    votes: list[float]
    vote_bias: float

    @classmethod
    def from_rule(cls) -> SegmentationNetwork:
        """Build an untrained baseline network that classifies a pixel as water if green > NIR."""
        centre_weights = {
            9 * BANDS.index("green") + 4: 1.0,
            9 * BANDS.index("nir") + 4: -1.0,
        }
        return cls(
            [
                [BAND_SCALE * centre_weights.get(index, 0.0)]
                for index in range(N_INPUTS)
            ],
            [-0.5],
            [2.0],
            -1.0,
        )

    def __call__(self, bands: Mapping[str, np.ndarray]) -> np.ndarray:
        scaled = (
            np.nan_to_num((bands[name] - BAND_CENTRE) / BAND_SCALE) for name in BANDS
        )
        inputs = np.stack(
            [view for band in scaled for view in neighbourhoods(band, border="edge")],
            axis=-1,
        )
        feature_maps = inputs @ np.float32(self.filters) + np.float32(
            self.filter_biases
        )
        return (1 + np.tanh(feature_maps / 2)) / 2 @ np.float32(
            self.votes
        ) + self.vote_bias > 0


def _build_training_examples(patches: DataFrame) -> DataFrame:
    """Return the ``label`` and normalised 3x3 neighbourhood ``features`` of each labelled pixel."""
    size = F.col("patch_size")
    rows = [clamp(F.col("line_no") + offset, 0, size - 1) for offset in (-1, 0, 1)]
    columns = [clamp(F.col("column_no") + offset, 0, size - 1) for offset in (-1, 0, 1)]
    neighbour_indices = F.array(
        *(row * size + column for row in rows for column in columns)
    )

    def scale_band(band: str) -> Column:
        return F.transform(
            "around",
            lambda i: coalesce_zero(
                (F.get(f"{band}_list", i) - BAND_CENTRE) / BAND_SCALE
            ),
        )

    features = array_to_vector(F.concat(*map(scale_band, BANDS))).alias("features")
    labelled = extract_labelled_pixels(
        patches.withColumns({f"{band}_list": F.col(band) for band in BANDS})
    )
    return add_columns_without_inlining(labelled, around=neighbour_indices).select(
        "label", features
    )


def train_network(
    patches: DataFrame, iterations: int = 40, seed: int = 7
) -> SegmentationNetwork:
    """Train the network on all labelled pixels' neighbourhoods as an MLlib perceptron with one hidden layer."""
    patches = materialize(repartition_by_key(patches, *PATCH_KEY))
    if not has_both_classes(extract_labelled_pixels(patches)):
        return SegmentationNetwork.from_rule()
    estimator = MultilayerPerceptronClassifier(
        layers=[N_INPUTS, N_FILTERS, 2], maxIter=iterations, seed=seed
    )
    fitted = estimator.fit(_build_training_examples(patches))
    sizes = [N_INPUTS * N_FILTERS, N_FILTERS, N_FILTERS * 2]
    filters, filter_biases, output_weights, class_biases = np.split(
        fitted.weights.toArray(), np.cumsum(sizes)
    )
    land_weights, water_weights = output_weights.reshape(N_FILTERS, 2).T
    return SegmentationNetwork(
        filters.reshape(N_INPUTS, N_FILTERS).tolist(),
        filter_biases.tolist(),
        (water_weights - land_weights).tolist(),
        float(class_biases[1] - class_biases[0]),
    )

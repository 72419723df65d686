"""The standardised precipitation index (SPI), computed as a z-score without fitting a distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainshed.functions.numbers import round_for_comparison, snap_to_zero, coalesce_zero

# Score assigned to rainfall in a month whose baseline has zero variance, as in a desert.
CAPPED_SCORE = 999.0
# Upper thresholds of the drought classes.
MODERATE_DROUGHT = -1.0
SEVERE_DROUGHT = -1.5
EXTREME_DROUGHT = -2.0
# Minimum rainfall for a wet day, in millimetres.
WET_DAY_MM = 1
# Fraction of the monthly rainfall normal used to score the first twelve days.
EARLY_MONTH_SHARE = 13 / 30.5


def raw_z_score(rain: Column, mean: Column, std: Column) -> Column:
    """Compute (rain - mean) / std: null for a missing baseline or 0 / 0, infinite for other divisions by zero."""
    anomaly = snap_to_zero(rain - mean)
    return F.when(std != 0, anomaly / std).when(
        (std == 0) & (anomaly != 0), anomaly * math.inf
    )


def early_month_z_score(rain: Column, mean: Column, std: Column) -> Column:
    """Compute the raw z-score for a month's first days by scaling the monthly mean and standard deviation."""
    return raw_z_score(rain, mean * EARLY_MONTH_SHARE, std * EARLY_MONTH_SHARE)


def average_scores(first: Column, second: Column) -> Column:
    """Average two raw scores, treating null as 0. Opposite infinities yield null."""
    return F.nanvl((coalesce_zero(first) + coalesce_zero(second)) / 2, F.lit(None))


def sanitise_score(score: Column, rain: Column) -> Column:
    """Make a raw score finite or null for publishing. Zero rainfall with no baseline counts as normal and scores 0."""
    return (
        F.when(F.abs(score) < math.inf, score)
        .when(score.isNull() & (rain == 0), 0.0)
        .when((score > 0) & (rain > 0), CAPPED_SCORE)
    )


def score_status(score: Column, rain: Column) -> Column:
    """Return how ``sanitise_score`` handles a raw score: ok, missing, capped or infinite."""
    return (
        F.when(F.abs(score) < math.inf, "ok")
        .when(score.isNull(), F.when(rain == 0, "ok").otherwise("missing"))
        .when((score > 0) & (rain > 0), "capped")
        .otherwise("infinite")
    )


def in_drought(spi: Column) -> Column:
    """Check whether a score falls in any drought class."""
    return round_for_comparison(spi) <= MODERATE_DROUGHT


def is_wet_day(rain: Column) -> Column:
    """Check whether an area's daily rainfall meets the wet-day threshold."""
    return round_for_comparison(rain) >= WET_DAY_MM

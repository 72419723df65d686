"""Spectral indices and pixel checks based on the green, red and nir (near-infrared) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainshed.functions.columns import all_of, any_of, is_true

BANDS = ("green", "red", "nir")
# Band values are reflectance multiplied by this scale factor.
REFLECTANCE_SCALE = 10_000


def _normalised_difference(band: Column, other: Column) -> Column:
    return F.try_divide(band - other, band + other)


def _has_data(*bands: str) -> Column:
    """Check that all bands are non-null and at least one is non-zero. Nodata pixels are 0 in every band."""
    return all_of(F.col(band).isNotNull() for band in bands) & any_of(
        F.col(band) != 0 for band in bands
    )


def vegetation_index() -> Column:
    """Compute NDVI, (nir - red) / (nir + red), or null if a band is missing or the bands sum to 0."""
    return _normalised_difference(F.col("nir"), F.col("red"))


def water_index() -> Column:
    """Compute NDWI, (green - nir) / (green + nir), or null if a band is missing or the bands sum to 0."""
    return _normalised_difference(F.col("green"), F.col("nir"))


def has_water_bands() -> Column:
    """Check whether the pixel has the green and nir bands needed for water detection."""
    return _has_data("green", "nir")


def has_all_bands() -> Column:
    """Check whether the pixel has all three bands."""
    return _has_data(*BANDS)


def green_over_nir() -> Column:
    """Check whether green exceeds nir, a simple test for water because water absorbs near-infrared light."""
    return is_true(F.col("green") > F.col("nir"))

"""The rain and forecast series of a set of areas, with shared intermediate results computed once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.operators import forecast, normals, rain, spi
from rainshed.operators.areas import filter_listed_areas, shapes_with_listings
from rainshed.operators.blocks import BLOCK_ID
from rainshed.operators.zones import (
    FORECAST_GRID,
    GRIDS,
    RAIN_GRID,
    WeightingRule,
    Zones,
    cover_weights,
)
from rainshed.session import materialize, run_concurrently
from rainshed.sources.inputs import Inputs

Derivation = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class AreaClimate:
    """Derives climate series for the listed areas from lazily computed, cached grid weights and aggregates.

    All computation runs once per zone, and only the result is expanded to the zone's areas.
    ``shapes`` comes from ``shapes_with_listings`` and defaults to all areas with the default region.
    ``period`` filters the days and forecast runs that are read, and is pushed down to the Parquet scan.
    ``weigh`` computes the area-to-cell weights.
    """

    def __init__(
        self,
        inputs: Inputs,
        shapes: DataFrame | None = None,
        period: Period | None = None,
        weigh: WeightingRule = cover_weights,
    ) -> None:
        self.inputs = inputs
        self.shapes = (
            shapes_with_listings(inputs.read("areas")) if shapes is None else shapes
        )
        self.listed = filter_listed_areas(self.shapes)
        self._period, self._weigh = period, weigh
        self._zones: dict[str, Zones] = {}

    def zones(self, *grids: str) -> list[Zones]:
        """Return the zones of the given grids, computing weights for all uncached grids in one pass."""
        if uncached_grids := [grid for grid in grids if grid not in self._zones]:
            cells = self.inputs.read("grid_cells").where(
                F.col("grid_name").isin(uncached_grids)
            )
            self._zones |= Zones.by_grid(
                uncached_grids, materialize(self._weigh(self.listed, cells))
            )
        return [self._zones[grid] for grid in grids]

    @property
    def rain_zones(self) -> Zones:
        """The zones of the observed grid."""
        return self.zones(RAIN_GRID)[0]

    @property
    def forecast_zones(self) -> Zones:
        """The zones of the forecast grid."""
        return self.zones(FORECAST_GRID)[0]

    def weights(self, grids: Sequence[str] = GRIDS) -> DataFrame:
        """Return the listed areas' cell weights on the given grids."""
        return reduce(DataFrame.union, (zones.weights for zones in self.zones(*grids)))

    def cell_stretches(self, **aggregates: Column) -> DataFrame:
        """Return the packed daily values of the areas' cells within the period."""
        return rain.cell_stretches(self._rain_grid(), **aggregates)

    def from_rain_months(self, transform: Derivation) -> DataFrame:
        """Apply ``transform`` to the monthly rain rows in a single query plan, without caching them."""
        return self.rain_zones.spread(transform(self._reduce_rain()))

    def from_increments(self, transform: Derivation) -> DataFrame:
        """Apply ``transform`` to the ensemble members' increments in a single query plan, without caching them."""
        return self.forecast_zones.spread(
            transform(self._reduce_forecasts()).drop(BLOCK_ID)
        )

    def reduce_grids(self, grids: Sequence[str] = GRIDS) -> AreaClimate:
        """Materialize the grids' series eagerly and concurrently instead of on first use."""
        self.zones(*grids)
        series_loaders = {
            RAIN_GRID: lambda: self._rain_months,
            FORECAST_GRID: lambda: self._run_months,
        }
        run_concurrently(self.inputs.spark, *(series_loaders[grid] for grid in grids))
        return self

    def rain_months(self) -> DataFrame:
        """Return the monthly rain rows for each area."""
        return self.rain_zones.spread(self._rain_months)

    def window_totals(self, period: Period) -> DataFrame:
        """Return monthly totals that include only the days within ``period``."""
        return self.rain_zones.spread(spi.window_totals(self._rain_months, period))

    def monthly_rain(self) -> DataFrame:
        """Return monthly rainfall totals."""
        return self.rain_zones.spread(self._monthly_totals)

    def rain_normals(
        self,
        baseline: Period = normals.RAIN_BASELINE,
        transform: Derivation = _identity,
    ) -> DataFrame:
        """Return the observed climatology, with an optional ``transform`` applied."""
        return self.rain_zones.spread(
            transform(normals.rain_normals(self._monthly_totals, baseline))
        )

    def observed_spi(self) -> DataFrame:
        """Return the SPI of every observed month."""
        return self.rain_zones.spread(spi.score_series(self._monthly_totals))

    def forecast_months(self) -> DataFrame:
        """Return the first seven monthly totals of every forecast run."""
        return self.forecast_zones.spread(self._first_months)

    def forecast_normals(
        self,
        baseline: Period = normals.FORECAST_BASELINE,
        transform: Derivation = _identity,
    ) -> DataFrame:
        """Return the forecast climatology, with an optional ``transform`` applied."""
        return self.forecast_zones.spread(
            transform(normals.forecast_normals(self._first_months, baseline))
        )

    def forecast_spi(self) -> DataFrame:
        """Return the SPI for the six lead months of every forecast run."""
        return self.forecast_zones.spread(spi.forecast_scores(self._first_months))

    def forecast_ratio(
        self,
        baseline: Period = normals.RAIN_BASELINE,
        transform: Derivation = _identity,
    ) -> DataFrame:
        """Return each listed area's ratio of mean observed to mean forecast rain, with an optional ``transform``."""
        return normals.observed_to_forecast_ratio(
            self.listed.select("aoi_id"),
            self.rain_zones.spread(
                normals.mean_daily_rain(self._monthly_totals, baseline)
            ),
            self.forecast_zones.spread(
                normals.mean_step_rain(self._run_months, baseline)
            ),
        ).transform(transform)

    def _rain_grid(self) -> DataFrame:
        return self.rain_zones.narrow(self.inputs.read("rain_grid", self._period))

    def _reduce_rain(self) -> DataFrame:
        return rain.aggregate_zone_months(self._rain_grid(), self.rain_zones)

    def _reduce_forecasts(self) -> DataFrame:
        zones = self.forecast_zones
        grid = zones.narrow(self.inputs.read("forecast_grid", self._period))
        return forecast.member_increments(forecast.aggregate_zone_steps(grid, zones))

    @cached_property
    def _rain_months(self) -> DataFrame:
        return materialize(self._reduce_rain().drop("cell_counts"))

    @cached_property
    def _monthly_totals(self) -> DataFrame:
        return rain.monthly_totals(self._rain_months)

    @cached_property
    def _run_months(self) -> DataFrame:
        return materialize(forecast.aggregate_run_months(self._reduce_forecasts()))

    @cached_property
    def _first_months(self) -> DataFrame:
        return forecast.first_months(self._run_months)

"""Incrementally update monthly rain scores as daily grid values arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainshed.jobs.areas import load_current_areas
from rainshed.jobs.baselines import CELL_WEIGHTS, RAIN_NORMALS
from rainshed.operators import rain, spi
from rainshed.operators.pruning import prune_by_keys
from rainshed.operators.shapes import SHAPE_KEY, shape_hash
from rainshed.operators.zones import RAIN_GRID, Zones
from rainshed.session import materialize
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction
from rainshed.streaming.sink import start_stream

LIVE_GRID = Table("live_grid", partition_by=("month_start",), sort_by=("cell_id",))
LIVE_SCORES = Table(
    "live_scores", key=("aoi_id", "month_start"), partition_by=("score_year",)
)


def fold_scores(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per area and month, preserving the input columns."""
    key_columns = [*rain.AREA_MONTH_KEY, "score_year"]
    latest = F.max_by(F.struct(*revisions.drop(*key_columns).columns), "revision")
    return (
        revisions.groupBy(*key_columns)
        .agg(latest.alias("newest"))
        .select(*key_columns, "newest.*")
    )


def start_scores(
    inputs: Inputs,
    store: Store,
    since: date = spi.SCORED_PERIOD.first,
    every: str | None = None,
) -> StreamingQuery:
    """Rescore the area-months affected by each micro-batch, using the stored weights and climatology.

    The packed grid serves as the stream's state. Each affected area-month is recomputed from all its cells, so
    out-of-order, duplicate and late data give the same result. Writes are append-only: a batch adds its daily
    values and a new score revision. Areas whose geometry changed since their weights were stored are not scored.
    """
    shapes = load_current_areas(inputs, store).select("aoi_id", shape_hash())
    weights, normals = (
        store.read(table).join(shapes, SHAPE_KEY, "semi")
        for table in (CELL_WEIGHTS, RAIN_NORMALS.table)
    )
    zones, normals = Zones.on_grid(RAIN_GRID, weights), materialize(normals)

    def rescore(change: Transaction, batch: DataFrame) -> None:
        incoming = change.stage(rain.cell_stretches(zones.narrow(batch)))
        affected_keys = change.stage(
            zones.cover(incoming).select(*rain.AREA_MONTH_KEY).distinct()
        )
        cell_ids = zones.cells.join(affected_keys, "aoi_id", "semi").select("cell_id")
        merged = rain.DAY_PACKING.merge(
            incoming.unionByName(
                prune_by_keys(change.stored_near(LIVE_GRID, incoming), cell_ids)
            )
        )
        totals = rain.monthly_totals(
            rain.aggregate_area_months(zones.cover(merged, only=affected_keys))
        )
        scores = spi.score_against_normals(
            zones.spread(totals.drop("first12_tp")), normals
        )
        revision = F.lit(store.manifest()["version"]).cast("bigint")
        change.append(LIVE_GRID, incoming)
        change.append(
            LIVE_SCORES,
            scores.withColumns(
                {"score_year": F.year("month_start"), "revision": revision}
            ),
        )

    grid = (
        inputs.stream("rain_grid")
        .where(F.col("obs_date") >= since)
        .select("cell_id", "obs_date", "precip")
    )
    return start_stream("rain_scores", grid, store, rescore, every)


def live_scores(store: Store) -> DataFrame:
    """Return the current score for each area and month."""
    return fold_scores(store.read(LIVE_SCORES)).drop("score_year", "revision")

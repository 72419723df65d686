"""Traverse the drainage graph and accumulate values downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.operators.areas import BASIN, WATERBODY, has_label
from rainshed.operators.shapes import with_surface
from rainshed.operators.skew import salted_left_join
from rainshed.session import materialize


def _init_pointers(areas: DataFrame) -> DataFrame:
    """Build one-hop pointers: the area ``reached``, ``n_hops`` and ``lowest`` id visited. Outlets point to themselves."""
    targets = areas.selectExpr("aoi_id AS drains_to", "aoi_id AS target")
    return salted_left_join(
        areas.select("aoi_id", "drains_to"), targets, "drains_to", "aoi_id"
    ).select(
        "aoi_id",
        F.coalesce("target", "aoi_id").alias("reached"),
        F.isnotnull("target").cast("bigint").alias("n_hops"),
        F.col("aoi_id").alias("lowest"),
    )


def _double_pointers(pointers: DataFrame, jump_length: int) -> DataFrame:
    """Advance the pointers to twice ``jump_length`` hops. Areas that have reached their outlet skip the join."""
    next_pointers = pointers.toDF("reached", "next_reached", "next_hops", "next_lowest")
    advanced = salted_left_join(
        pointers.where(F.col("n_hops") == jump_length),
        next_pointers,
        "reached",
        "aoi_id",
    ).select(
        "aoi_id",
        F.col("next_reached").alias("reached"),
        (F.col("n_hops") + F.col("next_hops")).alias("n_hops"),
        F.least("lowest", "next_lowest").alias("lowest"),
    )
    return advanced.union(pointers.where(F.col("n_hops") < jump_length))


def _sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in df.columns if column not in keys)
    )


class DrainageNetwork:
    """The river network defined by ``drains_to``, preprocessed with pointer doubling.

    After pass k, every area points 2**k hops downstream, so the number of joins is logarithmic in the
    river length and the full transitive closure is never built. The set of jump targets shrinks with
    each pass until only the areas in cycles remain.
    """

    def __init__(self, areas: DataFrame) -> None:
        pointers = materialize(_init_pointers(areas))
        self._leaps: list[DataFrame] = []
        prev_n_targets = None
        while True:
            jump_length = 2 ** len(self._leaps)
            active = pointers.where(F.col("n_hops") == jump_length)
            targets = active.selectExpr("reached AS aoi_id").distinct()
            n_targets = targets.count()
            if n_targets == 0 or prev_n_targets == n_targets <= jump_length:
                break
            self._leaps.append(active.select("aoi_id", "reached"))
            pointers = materialize(_double_pointers(pointers, jump_length))
            prev_n_targets = n_targets
        self._settled = pointers.where(F.col("n_hops") < jump_length)
        # Each cycle is identified by the minimum id visited in a full traversal.
        self._loops = active.join(targets, "aoi_id").selectExpr(
            "aoi_id", "lowest AS loop_id"
        )

    def outlets(self) -> DataFrame:
        """Return ``outlet_id`` and ``n_hops`` for each area that does not drain into a cycle."""
        return self._settled.selectExpr(
            "aoi_id", "reached AS outlet_id", "int(n_hops) AS n_hops"
        )

    def upstream_sums(self, values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """For each area and ``by`` group, sum all other columns over the area's ``n_sources`` upstream areas.

        ``values`` must have one row per ``aoi_id`` and ``by`` group. Areas with no upstream source are omitted.
        """
        sources = values.withColumn("n_sources", F.lit(1).cast("bigint"))
        if not self._leaps:
            return sources.limit(0)
        acyclic_sums = self._passed_down(sources, by).join(
            self._loops, "aoi_id", "anti"
        )
        return acyclic_sums.unionByName(self._shared_on_loops(sources, by))

    def _passed_down(self, sources: DataFrame, by: Sequence[str]) -> DataFrame:
        """Propagate values one hop, then along each jump table. Every distance is a unique sum of jump lengths."""
        totals = (
            sources.join(self._leaps[0], "aoi_id")
            .drop("aoi_id")
            .withColumnRenamed("reached", "aoi_id")
        )
        for jumps in self._leaps:
            propagated = totals.join(jumps, "aoi_id", "left").withColumn(
                "aoi_id", F.explode(F.array("aoi_id", "reached"))
            )
            totals = _sum_by_key(
                propagated.where("aoi_id IS NOT NULL").drop("reached"), ["aoi_id", *by]
            )
        return totals

    def _shared_on_loops(self, sources: DataFrame, by: Sequence[str]) -> DataFrame:
        """For each area in a cycle, return the total that drains into the cycle minus the area's own value.

        Propagating along the jump tables would count values again on every traversal of the cycle.
        """
        cycle_inflows = self._leaps[-1].join(
            self._loops.withColumnRenamed("aoi_id", "reached"), "reached"
        )
        cycle_totals = _sum_by_key(
            sources.join(cycle_inflows, "aoi_id").drop("aoi_id", "reached"),
            ["loop_id", *by],
        )
        keys = ["aoi_id", *by]
        negated = sources.withColumns(
            {column: -F.col(column) for column in sources.columns if column not in keys}
        )
        totals = self._loops.join(cycle_totals, "loop_id").drop("loop_id")
        return _sum_by_key(
            totals.unionByName(negated.join(self._loops, "aoi_id", "semi")), keys
        ).where("n_sources > 0")


def trace_catchments(areas: DataFrame) -> DataFrame:
    """Return each area's outlet, hop count to that outlet, and number of upstream areas."""
    network = DrainageNetwork(areas)
    area_ids = areas.select("aoi_id")
    return (
        area_ids.join(network.outlets(), "aoi_id", "left")
        .join(network.upstream_sums(area_ids), "aoi_id", "left")
        .withColumnRenamed("n_sources", "n_upstream")
        .fillna({"n_upstream": 0})
    )


def catchment_rain(
    areas: DataFrame, shapes: DataFrame, monthly_rain: DataFrame
) -> DataFrame:
    """Compute the area-weighted mean rainfall over all upstream basins for each waterbody and month."""
    basins = with_surface(shapes.where(has_label(BASIN))).select("aoi_id", "surface")
    volumes = monthly_rain.join(basins, "aoi_id").selectExpr(
        "aoi_id", "month_start", "surface", "surface * tp AS volume"
    )
    return (
        DrainageNetwork(areas)
        .upstream_sums(materialize(volumes), by=["month_start"])
        .join(areas.where(has_label(WATERBODY)), "aoi_id", "semi")
        .selectExpr(
            "aoi_id",
            "month_start",
            "n_sources AS n_basins",
            "try_divide(volume, surface) AS tp",
        )
    )

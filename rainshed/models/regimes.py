"""Cluster areas by their seasonal rainfall profile."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import add_columns_without_inlining
from rainshed.functions.numbers import array_sum
from rainshed.session import materialize

MAX_PASSES = 200
# K-means has converged once at most this fraction of areas would be reassigned.
CONVERGED_SHARE = 0.002
# Raise an error if more than this fraction of areas would still be reassigned after the final iteration.
UNCONVERGED_SHARE = 0.05
# Round centroids to this many decimals so that floating-point summation order cannot change the clusters.
CENTROID_DECIMALS = 12


def build_rain_profiles(normals: DataFrame) -> DataFrame:
    """Return ``annual_tp`` and its monthly fractions for each area with 12 monthly normals and non-zero rainfall."""
    monthly_means = F.sort_array(F.collect_list(F.struct("month_no", "tp_mean")))[
        "tp_mean"
    ]
    return (
        normals.groupBy("aoi_id")
        .agg(monthly_means.alias("means"))
        .withColumn("annual_tp", array_sum(F.col("means")))
        .where("size(means) = 12 AND annual_tp > 0")
        .select(
            "aoi_id",
            "annual_tp",
            F.transform("means", lambda tp_mean: tp_mean / F.col("annual_tp")).alias(
                "profile"
            ),
        )
    )


def _centroid_distances(centroids: dict[int, list[float]]) -> Column:
    """Return one struct per cluster with the profile's squared ``distance`` to the centroid and the cluster ``number``."""
    centroids_json = json.dumps(
        [
            {"number": cluster_no, "shares": shares}
            for cluster_no, shares in centroids.items()
        ]
    )

    def distance_to_centroid(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid["shares"], lambda x, y: (x - y) * (x - y)
        )
        return F.struct(
            array_sum(squared_diffs).alias("distance"),
            centroid["number"].alias("number"),
        )

    return F.transform(
        F.from_json(
            F.lit(centroids_json), "array<struct<number: int, shares: array<double>>>"
        ),
        distance_to_centroid,
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Run k-means with up to six clusters and return aoi_id, annual_tp, cluster_no and squared_distance to the centroid.

    Clusters are initialised from the two-month bin containing each area's wettest month, so the result is
    deterministic and never worse than that grouping. MLlib's k-means does not accept initial clusters.
    Each iteration is a single aggregation that collects at most six rows.
    """
    profiles = materialize(profiles)
    profile = F.col("profile")
    cluster_no = F.col("cluster_no")
    wettest_month = F.array_position(profile, F.array_max(profile)) - 1
    prev_assignment = F.lit(-1)
    assignment = F.floor(wettest_month / 2).cast("int")
    centroid = F.array(
        *(F.round(F.avg(profile[month]), CENTROID_DECIMALS) for month in range(12))
    ).alias("centre")
    for iteration in range(MAX_PASSES + 1):
        clusters = (
            add_columns_without_inlining(profiles, cluster_no=assignment)
            .groupBy(cluster_no)
            .agg(
                centroid,
                F.count("*").alias("n_areas"),
                F.count_if(cluster_no != prev_assignment).alias("n_moved"),
            )
            .collect()
        )
        n_areas, n_reassigned = (
            sum(cluster[name] for cluster in clusters)
            for name in ("n_areas", "n_moved")
        )
        if iteration and (
            n_reassigned <= CONVERGED_SHARE * n_areas or iteration == MAX_PASSES
        ):
            break
        distances = _centroid_distances(
            {cluster.cluster_no: cluster.centre for cluster in clusters}
        )
        prev_assignment = assignment
        assignment = F.array_min(distances)["number"]
    if n_reassigned > UNCONVERGED_SHARE * n_areas:
        raise RuntimeError(
            f"After {MAX_PASSES} passes, {n_reassigned} of {n_areas} areas are nearer to another cluster."
        )
    assigned_cluster = F.filter(
        distances, lambda cluster: cluster["number"] == cluster_no
    )[0]
    clustered_profiles = add_columns_without_inlining(
        profiles, cluster_no=prev_assignment
    )
    return clustered_profiles.select(
        "aoi_id",
        "annual_tp",
        cluster_no,
        assigned_cluster["distance"].alias("squared_distance"),
    )

"""Search the scene catalogue by location, time, collection and search parameters."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import any_of
from rainshed.functions.dates import Period, utc_date
from rainshed.functions.documents import (
    as_array,
    as_integer,
    as_number,
    as_string,
    member,
)
from rainshed.functions.geometry import Box
from rainshed.functions.numbers import finite
from rainshed.operators.numbering import with_group_row_number
from rainshed.operators.skew import doubly_salted_join
from rainshed.operators.spatial import join_boxes
from rainshed.session import materialize

# Catalogue collections.
SENTINEL_2 = "sentinel-s2-l2a-cogs"
LANDSAT = "landsat-c2l2-sr"
SENTINEL_1 = "sentinel-1"

SCENE_TILE_DEGREES = 1.0
# Scenes with cloud cover above this threshold are excluded from the fetch backlog.
BACKLOG_MAX_CLOUD = 20


def parse_search_settings(params: Column) -> dict[str, Column]:
    """Extract the ``Search`` settings from VARIANT search parameters. Missing or wrongly typed values become null."""
    cloud_filter = member(params, "query", "eo:cloud_cover")
    max_items = as_integer(member(params, "max_items"))
    return {
        "min_cloud": as_number(member(cloud_filter, "gte")),
        "max_cloud": as_number(member(cloud_filter, "lte")),
        "platforms": F.transform(
            as_array(member(params, "query", "platform", "in")), as_string
        ),
        "max_items": F.when(max_items >= 0, max_items),
    }


def matches_search_settings() -> Column:
    """Check a scene against the ``parse_search_settings`` columns in its row. A null value fails any filter on it."""
    cloud_cover = F.col("cloud_cover")
    min_cloud = F.col("min_cloud")
    max_cloud = F.col("max_cloud")
    in_cloud_range = (min_cloud.isNull() | (cloud_cover >= min_cloud)) & (
        max_cloud.isNull() | (cloud_cover <= max_cloud)
    )
    return in_cloud_range & (
        F.isnull("platforms") | F.array_contains("platforms", F.col("platform"))
    )


@dataclass(frozen=True)
class Search:
    """Scene filters for one collection. ``max_items`` limits each area to its earliest hits."""

    collection: str
    min_cloud: float | None = None
    max_cloud: float | None = None
    platforms: tuple[str, ...] | None = None
    max_items: int | None = None

    @classmethod
    def from_params(cls, collection: str, params: str) -> Search:
        """Parse STAC-style JSON such as ``{"query": {"eo:cloud_cover": {"lte": 10}}, "max_items": 5}``.

        As in ``parse_search_settings``, wrongly typed settings and negative limits are ignored.
        """
        if not isinstance(settings := json.loads(params), dict):
            raise ValueError("Search parameters must be a JSON object.")

        def get_setting(allowed_types: tuple[type, ...], *path: str):
            value = settings
            for key in path:
                value = value.get(key) if isinstance(value, dict) else None
            return value if type(value) in allowed_types else None

        min_cloud, max_cloud = (
            get_setting((int, float), "query", "eo:cloud_cover", op)
            for op in ("gte", "lte")
        )
        raw_platforms = get_setting((list,), "query", "platform", "in")
        max_items = get_setting((int,), "max_items")
        platforms = (
            None
            if raw_platforms is None
            else tuple(name for name in raw_platforms if isinstance(name, str))
        )
        return cls(
            collection,
            min_cloud,
            max_cloud,
            platforms,
            max_items if 0 <= (max_items or 0) < 2**63 else None,
        )

    def matches(self) -> Column:
        """Build the filter predicate for catalogue rows. ``max_items`` is not row-level, so it is not applied."""
        predicate = F.col("collection_name") == self.collection
        if self.min_cloud is not None:
            predicate &= F.col("cloud_cover") >= self.min_cloud
        if self.max_cloud is not None:
            predicate &= F.col("cloud_cover") <= self.max_cloud
        if self.platforms is not None:
            predicate &= F.col("platform").isin(list(self.platforms))
        return predicate


def matches_any_search(searches: tuple[Search, ...]) -> Column:
    """Check whether a catalogue row matches at least one search."""
    return any_of(search.matches() for search in searches)


VEGETATION_SEARCHES = (Search(SENTINEL_2), Search(LANDSAT, min_cloud=0, max_cloud=10))
RADAR_SEARCH = Search(SENTINEL_1)
# Searches for the water job, keyed by constellation name.
WATER_SEARCHES = {
    "sentinel-2": Search(SENTINEL_2),
    "landsat-5": Search(LANDSAT, min_cloud=0, max_cloud=20, platforms=("LANDSAT_5",)),
    "landsat-7": Search(LANDSAT, min_cloud=0, max_cloud=20, platforms=("LANDSAT_7",)),
    "landsat-8": Search(LANDSAT, min_cloud=0, max_cloud=20, platforms=("LANDSAT_8",)),
}


def catalogue(scenes: DataFrame, period: Period | None = None) -> DataFrame:
    """Return deduplicated scenes that have an acquisition time and a valid footprint, adding the UTC ``scene_date``.

    NaN cloud cover becomes null; ``cloud_unrated`` flags scenes where it was already null, such as radar scenes.
    """
    west, south, east, north = map(finite, Box.of("bbox"))
    return (
        scenes.where(
            period.holds_instant("acquired_at")
            if period
            else F.isnotnull("acquired_at")
        )
        .where((west <= east) & (south <= north))
        .withColumns(
            {
                "cloud_unrated": F.isnull("cloud_cover"),
                "cloud_cover": F.nanvl("cloud_cover", F.lit(None)),
            }
        )
        .distinct()
        .withColumn("scene_date", utc_date(F.col("acquired_at")))
    )


def area_boxes(shapes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Materialize the areas that have a bounding box, so that a search parses their geometry only once."""
    return materialize(
        shapes.where("box IS NOT NULL").select("aoi_id", "box", *passthrough_cols)
    )


def find_scenes(boxes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Join each area to the catalogue scenes whose footprint intersects its bounding box."""
    join_fn = partial(doubly_salted_join, row_id="aoi_id", other_id="scene_id")
    return join_boxes(boxes, "box", scenes, "bbox", SCENE_TILE_DEGREES, join_fn)


def number_hits(hits: DataFrame, search_key: str) -> DataFrame:
    """Add ``hit_no``, a 1-based row number within each search, ordered by acquisition time."""
    hits_with_month = hits.withColumn("scene_month", F.trunc("scene_date", "month"))
    return with_group_row_number(
        hits_with_month,
        [search_key],
        "scene_month",
        ["acquired_at", "scene_id"],
        "hit_no",
    )


def clearest_per_month(boxes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Select, per area and month, the least cloudy optical scene that covers the whole bounding box."""
    optical_searches = tuple(
        Search(collection, min_cloud=0, max_cloud=100)
        for collection in (SENTINEL_2, LANDSAT)
    )
    clearest_scene = F.min(F.struct("cloud_cover", "acquired_at", "scene_id"))
    return (
        find_scenes(boxes, scenes.where(matches_any_search(optical_searches)))
        .where(Box.of("bbox").covers(Box.of("box")))
        .groupBy("aoi_id", F.trunc("scene_date", "month").alias("month_start"))
        .agg(clearest_scene.alias("best"), F.count("*").alias("n_candidates"))
        .select(
            "aoi_id", "month_start", "best.scene_id", "best.cloud_cover", "n_candidates"
        )
    )


def summarize_coverage(hits: DataFrame, fetched_images: DataFrame) -> DataFrame:
    """Aggregate scene counts, the longest revisit gap and the fetch backlog per area and collection."""
    group_cols = ["aoi_id", "collection_name"]
    is_backlog_eligible = F.col("cloud_unrated") | F.col("cloud_cover").between(
        0, BACKLOG_MAX_CLOUD
    )
    previous_date = F.lag("scene_date").over(
        Window.partitionBy(*group_cols).orderBy("scene_date")
    )
    daily_counts = (
        hits.join(
            fetched_images.withColumn("fetched", F.lit(True)),
            ["aoi_id", "scene_id"],
            "left",
        )
        .groupBy(*group_cols, "scene_date")
        .agg(
            F.count("*").alias("n_scenes"),
            F.count("fetched").alias("n_fetched"),
            F.count_if(F.isnull("fetched") & is_backlog_eligible).alias("n_backlog"),
        )
        .withColumn("gap", F.datediff("scene_date", previous_date))
    )
    return daily_counts.groupBy(*group_cols).agg(
        F.sum("n_scenes").alias("n_scenes"),
        F.count("*").alias("n_dates"),
        F.min("scene_date").alias("first_date"),
        F.max("scene_date").alias("last_date"),
        F.max("gap").alias("longest_gap_days"),
        F.sum("n_fetched").alias("n_fetched"),
        F.sum("n_backlog").alias("n_backlog"),
    )

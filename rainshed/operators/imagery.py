"""Select a job's images and aggregate each into a vegetation, moisture or water value."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import Period
from rainshed.functions.geometry import Box
from rainshed.functions.numbers import coalesce_zero
from rainshed.functions.spectra import has_water_bands, vegetation_index
from rainshed.operators import scenes
from rainshed.operators.events import MOISTURE_LABEL, VEGETATION_LABEL, WATER_LABEL
from rainshed.operators.patches import (
    FRAME_KEY,
    IMAGE_KEY,
    aggregate_image_totals,
    filter_by_images,
    pixels,
    filter_usable_patches,
)
from rainshed.operators.predictors import PixelRule, Predictor, is_model
from rainshed.operators.pruning import KeyFilter, prune_by_keys
from rainshed.operators.scenes import Search
from rainshed.operators.shapes import parse_shapes
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize
from rainshed.sources.inputs import Inputs

VEGETATION_PERIOD = Period.years(1981, 2021)
MOISTURE_PERIOD = Period.years(2016, 2021)
WATER_PERIOD = Period.years(2020, 2021)
CONSTELLATIONS = tuple(scenes.WATER_SEARCHES)
_EVENT_COLUMNS = [*IMAGE_KEY, "event_date", "label"]


@dataclass(frozen=True, eq=False)
class Product:
    """A product's per-image pixel counts and sums, and the event fields derived from them."""

    label: str
    counts: dict[str, Column]
    sums: dict[str, Column]
    amount: Column
    constellation: Column

    @classmethod
    def vegetation(cls) -> Product:
        """Define the mean NDVI product. Its value is 0 if there are no valid pixels."""
        is_sentinel = F.col("collection_name").contains("sentinel-s2")
        return cls(
            label=VEGETATION_LABEL,
            counts={"ndvi_pixels": vegetation_index().isNotNull()},
            sums={"ndvi_sum": vegetation_index()},
            amount=coalesce_zero(F.try_divide("ndvi_sum", "ndvi_pixels")),
            constellation=F.when(is_sentinel, "sentinel-2").otherwise(
                F.col("platform")
            ),
        )

    @classmethod
    def moisture(cls) -> Product:
        """Define the mean soil moisture product. Its value is null if there are no valid pixels."""
        return cls(
            label=MOISTURE_LABEL,
            counts={"moisture_pixels": F.isnotnull("moisture")},
            sums={"moisture_sum": F.col("moisture")},
            amount=F.try_divide("moisture_sum", "moisture_pixels"),
            constellation=F.lit(None).cast("string"),
        )

    @classmethod
    def water(cls) -> Product:
        """Define the water extent product: the number of valid pixels a predictor classifies as water."""
        return cls(
            label=WATER_LABEL,
            counts={
                "seen_pixels": has_water_bands(),
                "water_pixels": has_water_bands() & F.col("is_water"),
            },
            sums={},
            amount=F.col("water_pixels").cast("double"),
            constellation=F.when(
                F.col("collection_name") == scenes.SENTINEL_2, "sentinel-2"
            ).otherwise("landsat"),
        )


def water_searches(constellations: Iterable[str]) -> tuple[Search, ...]:
    """Return the catalogue searches for the given constellations, raising ValueError for unknown names."""
    names = list(constellations)
    if unknown := sorted(set(names) - set(CONSTELLATIONS)):
        raise ValueError(
            f"Unknown constellations {unknown}; choose from {list(CONSTELLATIONS)}."
        )
    return tuple(scenes.WATER_SEARCHES[name] for name in names)


class AreaImagery:
    """Images with pixel data that match the given searches and period, one per area and scene.

    ``areas`` defaults to the full input table, and ``table`` is the name of the input table of patches.
    """

    def __init__(
        self,
        inputs: Inputs,
        searches: tuple[Search, ...],
        period: Period | None,
        areas: DataFrame | None = None,
        table: str = "scene_patches",
    ) -> None:
        self.areas = inputs.read("areas") if areas is None else areas
        self.shapes = parse_shapes(self.areas)
        self.boxes = scenes.area_boxes(self.shapes)
        self._searches = searches
        self._catalogue = scenes.catalogue(inputs.read("scenes"), period)
        self._patches = filter_usable_patches(
            inputs.read_patches(
                table, period, {search.collection for search in searches}
            )
        )

    @classmethod
    def for_vegetation(cls, inputs: Inputs) -> AreaImagery:
        """Load imagery for all areas using the vegetation job's default searches and period."""
        return cls(inputs, scenes.VEGETATION_SEARCHES, VEGETATION_PERIOD)

    @classmethod
    def for_moisture(cls, inputs: Inputs) -> AreaImagery:
        """Load imagery for all areas using the soil job's default search and period."""
        return cls(inputs, (scenes.RADAR_SEARCH,), MOISTURE_PERIOD)

    @classmethod
    def for_backscatter(
        cls, inputs: Inputs, areas: DataFrame | None = None
    ) -> AreaImagery:
        """Load raw radar imagery for the given areas with no date filter."""
        return cls(inputs, (scenes.RADAR_SEARCH,), None, areas, "radar_patches")

    @classmethod
    def for_water(cls, inputs: Inputs) -> AreaImagery:
        """Load imagery for all areas using the water job's default searches and period."""
        return cls(inputs, water_searches(CONSTELLATIONS), WATER_PERIOD)

    @cached_property
    def images(self) -> DataFrame:
        """The selected images with event_date, acquired_at, collection_name, platform and orbit_state.

        Patches carry area and scene IDs, so two equi-joins and a bounding box check replace a spatial join.
        Only searches with an item limit need the spatial join, as scenes without imagery count towards the limit.
        """
        image_keys = self._patches.select(*IMAGE_KEY).distinct()
        unlimited_searches = tuple(
            search for search in self._searches if search.max_items is None
        )
        match_dfs = [
            image_keys.join(
                self._catalogue.where(scenes.matches_any_search(unlimited_searches)),
                "scene_id",
            )
            .join(self.boxes, "aoi_id")
            .where(Box.of("box").meets(Box.of("bbox")))
        ]
        for search in set(self._searches) - set(unlimited_searches):
            hits = scenes.find_scenes(
                self.boxes, self._catalogue.where(search.matches())
            )
            limited_hits = scenes.number_hits(hits, "aoi_id").where(
                f"hit_no <= {search.max_items:d}"
            )
            match_dfs.append(limited_hits.join(image_keys, IMAGE_KEY, "semi"))
        columns = [
            *IMAGE_KEY,
            "scene_date AS event_date",
            "acquired_at",
            "collection_name",
            "platform",
            "orbit_state",
        ]
        selected_images = reduce(
            DataFrame.union, (df.selectExpr(*columns) for df in match_dfs)
        )
        return materialize(
            selected_images.distinct() if len(match_dfs) > 1 else selected_images
        )

    def obstacles(self) -> DataFrame:
        """Return a skip ``reason`` per area: 'geometry' if it has no bounding box to search with, otherwise null."""
        areas_with_boxes = self.areas.join(self.boxes, "aoi_id", "left")
        return areas_with_boxes.select(
            "aoi_id", F.when(F.isnull("box"), "geometry").alias("reason")
        )

    def scanned_patches(self, predictor: Predictor = PixelRule()) -> DataFrame:
        """Return patches for a map-side aggregation whose result is then joined to ``images``.

        Filtering is exact for models. For built-in expressions, extra patches may remain to avoid shuffling bands.
        """
        if is_model(predictor):
            return filter_by_images(self._patches, self.images, exactly=True)
        key_filter = KeyFilter(self.images.select(*IMAGE_KEY))
        candidates = key_filter.narrow(self._patches)
        return (
            candidates
            if key_filter.are_few
            else prune_by_keys(candidates, self.images.select("scene_id").distinct())
        )

    def patches(self) -> DataFrame:
        """Return the selected images' patches, including duplicates, with event_date and orbit_state.

        Bands are shuffled once, by frame, which distributes large images and co-locates each pixel's time series.
        Each frame is joined to a map of its own scenes, whose size is bounded by the date range.
        """
        patches = self.scanned_patches()
        scene_entry = F.struct("scene_id", F.struct("event_date", "orbit_state"))
        frame_scenes = (
            patches.select(*FRAME_KEY, "scene_id")
            .distinct()
            .join(self.images, IMAGE_KEY)
        )
        scene_lookup = frame_scenes.groupBy(*FRAME_KEY).agg(
            F.map_from_entries(F.collect_list(scene_entry)).alias("scenes")
        )
        joined = repartition_by_key(patches, *FRAME_KEY).join(scene_lookup, FRAME_KEY)
        matched = joined.withColumn(
            "image", F.try_element_at("scenes", "scene_id")
        ).where("image IS NOT NULL")
        return matched.select(*patches.columns, "image.*")

    def ndvi_events(self) -> DataFrame:
        """Compute the mean NDVI of each image."""
        events = self._events(Product.vegetation(), pixels)
        return events.selectExpr(
            *_EVENT_COLUMNS,
            "constellation",
            "ndvi_pixels AS n_pixels",
            "amount AS mean_value",
        )

    def moisture_events(self) -> DataFrame:
        """Compute the mean soil moisture of each image."""
        events = self._events(Product.moisture(), pixels)
        return events.selectExpr(
            *_EVENT_COLUMNS, "moisture_pixels AS n_pixels", "amount AS mean_value"
        )

    def water_events(self, predictor: Predictor = PixelRule()) -> DataFrame:
        """Count each image's valid pixels and those the predictor classifies as water."""
        events = self._events(Product.water(), predictor, exactly=is_model(predictor))
        return events.select(
            *_EVENT_COLUMNS, "constellation", "platform", "seen_pixels", "water_pixels"
        )

    def _events(
        self, product: Product, to_pixels: Predictor, exactly: bool = False
    ) -> DataFrame:
        totals = aggregate_image_totals(
            to_pixels(filter_by_images(self._patches, self.images, exactly)),
            product.counts,
            product.sums,
        )
        fields = {
            "label": F.lit(product.label),
            "constellation": product.constellation,
            "amount": product.amount,
        }
        return self.images.join(totals, IMAGE_KEY).withColumns(fields)

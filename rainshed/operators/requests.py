"""Apply defaults to run requests, validate them and execute their scene searches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import (
    select_by_key,
    add_columns_without_inlining,
    first_failed_check,
)
from rainshed.functions.dates import Period, iso_date
from rainshed.functions.documents import (
    OVERSIZED,
    exceeds_limits,
    is_object,
    parse_strict,
)
from rainshed.operators import scenes
from rainshed.operators.areas import takes_rain
from rainshed.operators.imagery import CONSTELLATIONS, Product
from rainshed.operators.patches import (
    IMAGE_KEY,
    aggregate_image_totals,
    filter_by_images,
)
from rainshed.operators.predictors import PixelRule, Predictor, is_model
from rainshed.operators.shapes import parse_shapes
from rainshed.operators.skew import salted_join, salted_left_join
from rainshed.operators.spi import OUTPUTS, SCORED_PERIOD
from rainshed.session import materialize

RAIN_FLOW = "precipitation"
IMAGERY_FLOWS = {
    "ndvi": Product.vegetation,
    "soil_moisture": Product.moisture,
    "water": Product.water,
}
# Defaults for omitted request parameters.
DEFAULT_PERIODS = {
    RAIN_FLOW: SCORED_PERIOD,
    "ndvi": Period(date(2020, 1, 1), date(2020, 1, 8)),
    "soil_moisture": Period(date(2020, 12, 10), date(2021, 2, 1)),
    "water": Period(date(2020, 12, 10), date(2021, 2, 1)),
}
DEFAULT_CONSTELLATION = "sentinel-2"
DEFAULT_COLLECTION = scenes.SENTINEL_2


def _parse_date_or_default(date_column: str, defaults: dict[str, date]) -> Column:
    """Parse a request date, using the flow's default if it is missing. Return null for an invalid date."""
    return F.when(
        F.isnull(date_column), select_by_key(F.col("flow_name"), defaults)
    ).otherwise(iso_date(F.col(date_column)))


def _search_columns() -> dict[str, Column]:
    """Build the collection and settings columns for each request's scene search."""
    flow = F.col("flow_name")
    constellation = F.col("constellation")
    searches = scenes.WATER_SEARCHES.items()
    collections = {
        "ndvi": F.col("data_collection"),
        "soil_moisture": scenes.RADAR_SEARCH.collection,
        "water": select_by_key(
            constellation, {name: search.collection for name, search in searches}
        ),
    }
    water_settings = {
        "min_cloud": select_by_key(
            constellation, {name: search.min_cloud for name, search in searches}
        ),
        "max_cloud": select_by_key(
            constellation, {name: search.max_cloud for name, search in searches}
        ),
        "platforms": select_by_key(
            constellation,
            {
                name: list(search.platforms)
                for name, search in searches
                if search.platforms
            },
        ),
    }
    settings = {
        name: select_by_key(
            flow, {"ndvi": parsed_setting, "water": water_settings.get(name)}
        )
        for name, parsed_setting in scenes.parse_search_settings(
            F.col("params")
        ).items()
    }
    return {"collection_name": select_by_key(flow, collections), **settings}


def plan_requests(run_requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Validate requests, setting ``status`` to 'ok' or the first failed check. Invalid requests get null parameters."""
    flow = F.col("flow_name")
    skip_search_checks = (flow != "ndvi") | F.isnull("search_params")
    checks = {
        "flow": flow.isin(*DEFAULT_PERIODS),
        "area": F.isnotnull("takes_rain"),
        "dates": F.col("start_day") <= F.col("end_day"),
        "label": (flow != RAIN_FLOW) | F.col("takes_rain"),
        "constellation": (flow != "water")
        | F.col("constellation").isin(*CONSTELLATIONS),
        OVERSIZED: skip_search_checks
        | F.isnotnull("params")
        | ~exceeds_limits(F.col("search_params")),
        "search": skip_search_checks | is_object(F.col("params")),
    }
    with_defaults = run_requests.fillna(
        {"constellation": DEFAULT_CONSTELLATION, "data_collection": DEFAULT_COLLECTION}
    )
    validated_requests = add_columns_without_inlining(
        salted_left_join(
            with_defaults,
            areas.select("aoi_id", takes_rain().alias("takes_rain")),
            "aoi_id",
            "run_id",
        ),
        params=parse_strict(F.col("search_params")),
        start_day=_parse_date_or_default(
            "start_date",
            {name: period.first for name, period in DEFAULT_PERIODS.items()},
        ),
        end_day=_parse_date_or_default(
            "end_date", {name: period.last for name, period in DEFAULT_PERIODS.items()}
        ),
        status=first_failed_check(checks),
    )
    parameters = {
        "first_date": F.col("start_day"),
        "last_date": F.col("end_day"),
        "outputs": F.coalesce("include_outputs", F.lit(list(OUTPUTS))),
        **_search_columns(),
    }
    parameter_columns = (
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in parameters.items()
    )
    return validated_requests.select(
        "run_id", "flow_name", "aoi_id", "status", *parameter_columns
    )


def reject_unlisted_areas(plan: DataFrame, listed_areas: DataFrame) -> DataFrame:
    """Set the status to 'unlisted' for valid requests whose area is not in ``listed_areas``."""
    flagged = plan.join(
        listed_areas.select("aoi_id", F.lit(True).alias("is_listed")), "aoi_id", "left"
    )
    is_unlisted = (F.col("status") == "ok") & F.isnull("is_listed")
    return flagged.withColumn(
        "status", F.when(is_unlisted, "unlisted").otherwise(F.col("status"))
    ).drop("is_listed")


def search_requests(
    plan: DataFrame, areas: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the search hits for each valid imagery request, numbered by ``hit_no`` and limited to ``max_items``.

    Each area is searched once, regardless of how many requests reference it. Each request is then joined
    only to the result months that overlap its date range.
    """
    valid_requests = materialize(
        plan.where((F.col("status") == "ok") & F.col("flow_name").isin(*IMAGERY_FLOWS))
    )
    bounding_boxes = scenes.area_boxes(
        parse_shapes(areas.join(valid_requests.select("aoi_id").distinct(), "aoi_id"))
    )
    candidate_scenes = materialize(
        scenes.find_scenes(bounding_boxes, catalogue)
        .select(
            *IMAGE_KEY,
            "collection_name",
            "platform",
            "cloud_cover",
            "acquired_at",
            "scene_date",
        )
        .withColumn("scene_month", F.trunc("scene_date", "month"))
    )
    join_key = ["aoi_id", "collection_name", "scene_month"]
    hits = (
        salted_join(
            valid_requests,
            candidate_scenes.select(*join_key).distinct(),
            ["aoi_id", "collection_name"],
            row_id="run_id",
        )
        .where("scene_month <= last_date AND last_day(scene_month) >= first_date")
        .join(candidate_scenes, join_key)
        .where("scene_date BETWEEN first_date AND last_date")
        .where(scenes.matches_search_settings())
    )
    return scenes.number_hits(hits, "run_id").where(
        "max_items IS NULL OR hit_no <= max_items"
    )


def requested_scene_events(
    hits: DataFrame, patches: DataFrame, predictor: Predictor = PixelRule()
) -> DataFrame:
    """Build an event for each hit with pixel data. Each image is aggregated once across all requests and flows."""
    flow = F.col("flow_name")
    products = {name: factory() for name, factory in IMAGERY_FLOWS.items()}
    hits_with_patches = hits.join(patches.select(*IMAGE_KEY).distinct(), IMAGE_KEY)
    requested_images = materialize(
        hits_with_patches.select(
            "run_id",
            "flow_name",
            *IMAGE_KEY,
            "scene_date",
            "collection_name",
            "platform",
        )
    )
    totals = aggregate_image_totals(
        predictor(
            filter_by_images(
                patches,
                requested_images.select(*IMAGE_KEY).distinct(),
                exactly=is_model(predictor),
            )
        ),
        counts={
            name: condition
            for product in products.values()
            for name, condition in product.counts.items()
        },
        sums={
            name: value
            for product in products.values()
            for name, value in product.sums.items()
        },
    )
    return requested_images.join(totals, IMAGE_KEY).select(
        "run_id",
        "scene_id",
        "aoi_id",
        F.col("scene_date").alias("event_date"),
        select_by_key(
            flow, {name: product.label for name, product in products.items()}
        ).alias("label"),
        select_by_key(
            flow, {name: product.constellation for name, product in products.items()}
        ).alias("constellation"),
        select_by_key(
            flow, {name: product.amount for name, product in products.items()}
        ).alias("amount"),
    )

"""Retrieve soil moisture from radar backscatter and relate it to antecedent rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.numbers import finite
from rainshed.functions.scores import is_wet_day
from rainshed.operators.patches import FRAME_KEY, IMAGE_KEY, deduplicate_patches, pixels
from rainshed.operators.rain import explode_reported_days
from rainshed.session import materialize

ORBIT_STATES = ("ascending", "descending")
# Pixels with a historical backscatter range below this threshold (e.g. rock or roofs) carry no moisture signal.
MIN_BACKSCATTER_RANGE_DB = 0.5


def _backscatter_levels(patches: DataFrame) -> DataFrame:
    return pixels(patches).withColumn(
        "level", finite(F.get("backscatter", "position").cast("double"))
    )


def _backscatter_ranges(patches: DataFrame) -> DataFrame:
    """Build a map per frame from ``history`` to each pixel's min and max backscatter and pass count.

    Passes are pre-aggregated within each frame's task, then merged per pixel across frames of different patch sizes.
    """
    per_frame = _backscatter_levels(patches).groupBy(
        *FRAME_KEY, "history", "pixel_no", "y", "x"
    )
    per_frame = per_frame.agg(
        F.min("level").alias("dry"),
        F.max("level").alias("wet"),
        F.count("level").alias("n"),
    )
    pixel_window = Window.partitionBy("aoi_id", "y", "x", "history")
    stats = (
        agg_func(name).over(pixel_window).alias(name)
        for agg_func, name in ((F.min, "dry"), (F.max, "wet"), (F.sum, "n"))
    )
    return (
        per_frame.select(
            *FRAME_KEY, "history", F.struct("pixel_no", *stats).alias("range")
        )
        .groupBy(*FRAME_KEY, "history")
        .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
        .groupBy(*FRAME_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("history", "ranges"))).alias(
                "ranges"
            )
        )
    )


def retrieve_moisture(patches: DataFrame, orbit: str = "each") -> DataFrame:
    """Estimate relative soil moisture per pixel by change detection (Wagner, Lemoine and Rott, 1999).

    ``patches`` contains usable patches with event_date, orbit_state and a ``backscatter`` array in dB.
    Roughness and terrain are nearly constant, so a pixel's historical minimum backscatter represents
    dry soil (0) and its maximum represents saturated soil (1). Backscatter also depends on viewing direction:
    set ``orbit`` to 'each' for one time series per direction, 'all' for a combined series, or a single
    direction to filter on. Ranges are joined at patch level to avoid shuffling a row per pixel and pass.
    """
    if orbit not in ("each", "all", *ORBIT_STATES):
        raise ValueError(
            f"Unknown orbit '{orbit}'; choose each, all, {' or '.join(ORBIT_STATES)}."
        )
    if orbit in ORBIT_STATES:
        patches = patches.where(F.col("orbit_state") == orbit)
    history_key = (
        F.coalesce("orbit_state", F.lit("")) if orbit == "each" else F.lit(orbit)
    )
    patches = deduplicate_patches(patches).withColumn("history", history_key)
    patches_with_ranges = patches.join(
        _backscatter_ranges(patches), FRAME_KEY
    ).withColumn("ranges", F.col("ranges")[F.col("history")])
    level = F.col("level")
    pixel_range = F.get("ranges", "pixel_no")
    moisture = F.when(
        pixel_range.wet - pixel_range.dry >= MIN_BACKSCATTER_RANGE_DB,
        (level - pixel_range.dry) / (pixel_range.wet - pixel_range.dry),
    )
    metrics = pixel_range.n.alias("n_passes"), moisture.alias("relative_moisture")
    return (
        _backscatter_levels(patches_with_ranges)
        .where(level.isNotNull())
        .select(*IMAGE_KEY, "event_date", "orbit_state", "y", "x", *metrics)
    )


def with_preceding_rain(readings: DataFrame, rain_months: DataFrame) -> DataFrame:
    """Add rainfall totals for the 7 and 30 days before each reading, and the days since the last wet day.

    Reading dates are unioned with each area's daily rainfall, so one sorted pass computes both the
    rolling sums and the unbounded lookback. Window partition size is bounded by the date range.
    """
    readings = materialize(readings)
    join_keys = ["aoi_id", "event_date"]
    tp = F.col("tp")
    event_date = F.col("event_date")
    reading_dates = readings.select(*join_keys).distinct()
    daily_rain = explode_reported_days(
        rain_months.join(reading_dates, "aoi_id", "semi")
    ).where(tp.isNotNull())
    timeline = daily_rain.selectExpr(
        "aoi_id", "obs_date AS event_date", "tp"
    ).unionByName(reading_dates, allowMissingColumns=True)

    date_window = Window.partitionBy("aoi_id").orderBy(F.unix_date(event_date))
    window_7d, window_30d, unbounded_window = (
        date_window.rangeBetween(start, -1)
        for start in (-7, -30, Window.unboundedPreceding)
    )
    metrics = {
        "rain_7d": F.sum(tp).over(window_7d),
        "rain_30d": F.sum(tp).over(window_30d),
        "n_days_30d": F.count(tp).over(window_30d),
        "days_since_wet": F.datediff(
            event_date, F.max(F.when(is_wet_day(tp), event_date)).over(unbounded_window)
        ),
    }
    preceding_rain = timeline.withColumns(metrics).where(tp.isNull())
    return readings.join(preceding_rain, join_keys).select(*readings.columns, *metrics)

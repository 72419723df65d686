"""Detect the onset and end of each area's rainy season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import first_matching_name
from rainshed.functions.numbers import round_for_comparison
from rainshed.operators.rain import monthly_totals, explode_reported_days

# A year with fewer observed days than this could be missing the onset or end of its rainy season.
MIN_DAYS_PER_YEAR = 330
_AREA_YEAR_KEY = ["aoi_id", "year_start"]


def _with_rain_year(rain_months: DataFrame) -> DataFrame:
    """Add the rain year's start, total and observed day count to each month. Years start in the area's driest month."""
    month_no = F.month("month_start")
    year_window = Window.partitionBy(*_AREA_YEAR_KEY)
    monthly_mean = F.avg(F.when(F.col("n_days") > 0, F.col("tp"))).over(
        Window.partitionBy("aoi_id", month_no)
    )
    sort_key = F.when(F.col("usual").isNotNull(), F.struct("usual", month_no))
    driest_month = F.coalesce(
        F.min_by(month_no, sort_key).over(Window.partitionBy("aoi_id")), F.lit(1)
    )
    return (
        monthly_totals(rain_months, "aoi_id", "daily", "reported")
        .repartition("aoi_id")
        .withColumn("usual", round_for_comparison(monthly_mean))
        .withColumn(
            "year_start",
            F.add_months("month_start", -F.pmod(month_no - driest_month, 12)),
        )
        .withColumns(
            {
                "year_tp": F.sum("tp").over(year_window),
                "year_days": F.sum("n_days").over(year_window),
            }
        )
        .drop("tp")
    )


def rainy_seasons(
    rain_months: DataFrame, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Find, per area and year, the date range with the largest surplus over the year's mean daily rainfall.

    Uses the accumulated anomaly method of Liebmann and Marengo (2001), which needs no threshold and so
    suits both wet and dry climates. Returns one row per year with a reported day, with its observed ``n_days``
    and a ``status``: 'no_data', 'no_season' if there is no surplus, 'partial' if the season is based on
    fewer than ``min_days`` observed days, or 'ok'. The only shuffle is on monthly rows, and window
    partition sizes are bounded by the number of dates.
    """
    running_window = Window.partitionBy(*_AREA_YEAR_KEY).orderBy("obs_date")
    tp = F.col("tp")
    cum_tp = F.col("rain")
    cum_anomaly = F.col("surplus")
    anomaly = tp - F.try_divide("year_tp", "year_days")
    onset_candidate = F.struct(
        round_for_comparison(cum_anomaly - anomaly).alias("surplus"),
        "obs_date",
        (cum_tp - tp).alias("rain"),
    )
    season_to_date = F.struct(
        round_for_comparison(F.col("onset.surplus") - cum_anomaly).alias("shortfall"),
        F.col("obs_date").alias("end_date"),
        F.col("onset.obs_date").alias("onset_date"),
        (cum_tp - F.col("onset.rain")).alias("season_tp"),
    )
    length_days = (F.datediff("season.end_date", "season.onset_date") + 1).alias(
        "length_days"
    )
    n_days, season = F.col("n_days"), F.col("season")
    status = first_matching_name(
        {
            "no_data": n_days == 0,
            "no_season": season.isNull(),
            "partial": n_days < min_days,
        },
        "ok",
    )
    metric_cols = (
        "season.onset_date",
        "season.end_date",
        length_days,
        "season.season_tp",
        "year_tp",
    )
    return (
        explode_reported_days(_with_rain_year(rain_months))
        .withColumns(
            {
                "rain": F.sum(tp).over(running_window),
                "surplus": F.sum(anomaly).over(running_window),
            }
        )
        .withColumn(
            "onset", F.min(F.when(tp.isNotNull(), onset_candidate)).over(running_window)
        )
        .groupBy(*_AREA_YEAR_KEY)
        .agg(
            F.min(F.when(tp.isNotNull(), season_to_date)).alias("season"),
            F.sum(tp).alias("year_tp"),
            F.count(tp).alias("n_days"),
        )
        .withColumn("season", F.when(season["shortfall"] < 0, season))
        .select(*_AREA_YEAR_KEY, *metric_cols, n_days, status.alias("status"))
    )

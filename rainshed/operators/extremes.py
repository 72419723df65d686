"""Yearly dry-spell and heavy-rain metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import is_true
from rainshed.functions.scores import is_wet_day
from rainshed.operators.rain import explode_reported_days

HEAVY_RAIN_DAYS = 5


def yearly_extremes(rain_months: DataFrame) -> DataFrame:
    """Compute wet days, the longest dry spell and maximum one- and five-day rainfall per area and year.

    Monthly rows are shuffled once, before being exploded into days. A missing day breaks both a
    dry spell and a five-day rolling sum.
    """
    partition_cols = ["aoi_id", "obs_year"]
    obs_date = F.col("obs_date")
    date_window = Window.partitionBy(*partition_cols).orderBy(obs_date)

    def has_consecutive_days(offset: int) -> Column:
        return is_true(
            F.lag(obs_date, offset).over(date_window) == F.date_sub(obs_date, offset)
        )

    rolling_sum = sum(
        F.lag("tp", offset).over(date_window) for offset in range(HEAVY_RAIN_DAYS)
    )
    spell_boundary = F.when(F.col("wet"), obs_date).when(
        ~F.col("follows"), F.date_sub(obs_date, 1)
    )
    return (
        explode_reported_days(
            rain_months.withColumn("obs_year", F.year("month_start")).repartition(
                *partition_cols
            )
        )
        .where("tp IS NOT NULL")
        .withColumns(
            {
                "wet": is_wet_day(F.col("tp")),
                "follows": has_consecutive_days(1),
                "heavy": F.when(has_consecutive_days(HEAVY_RAIN_DAYS - 1), rolling_sum),
            }
        )
        .withColumn(
            "dry_days", F.datediff(obs_date, F.max(spell_boundary).over(date_window))
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if("wet").alias("wet_days"),
            F.max("dry_days").alias("longest_dry_spell"),
            F.max("tp").alias("max_1day"),
            F.max("heavy").alias("max_5day"),
        )
    )

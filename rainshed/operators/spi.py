"""Score observed and forecast rainfall against its climatology."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.dates import Period, month_index
from rainshed.functions.numbers import bit_mask, clamp, coalesce_zero
from rainshed.functions.scores import (
    average_scores,
    early_month_z_score,
    sanitise_score,
    raw_z_score,
    score_status,
)
from rainshed.operators.forecast import AREA_RUN_KEY, MONTHS_PER_RUN
from rainshed.operators.normals import (
    RAIN_BASELINE,
    with_forecast_normals,
    with_inline_forecast_normals,
    with_inline_normals,
    with_rain_normals,
)
from rainshed.operators.rain import (
    AREA_MONTH_KEY,
    EARLY_DAYS,
    MAX_DAYS_PER_MONTH,
    sum_of_days,
)

SCORED_PERIOD = Period.years(1993, 2020)
# Output names that a run uses to request observed, blended and forecast scores.
OBSERVED, BLENDED, FORECAST = OUTPUTS = ("back-cast", "month-offset", "forecast")
LEADS = {lead_no: f"lead_{lead_no}" for lead_no in range(1, MONTHS_PER_RUN)}
SCORE_COLUMNS = ["observed", "blended", *LEADS.values()]
COLUMNS_BY_OUTPUT = {
    OBSERVED: ["observed"],
    BLENDED: ["blended"],
    FORECAST: list(LEADS.values()),
}


def _row_score() -> Column:
    return raw_z_score(F.col("tp"), F.col("tp_mean"), F.col("tp_std"))


def _blended_score() -> Column:
    return average_scores(
        F.col("forecast_score"),
        early_month_z_score(F.col("first12_tp"), F.col("tp_mean"), F.col("tp_std")),
    )


def _with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", _row_score()).drop("tp_mean", "tp_std")


def _spi_and_status(rainfall_col: str = "tp") -> list[Column]:
    score = F.col("score")
    rainfall = F.col(rainfall_col)
    return [
        sanitise_score(score, rainfall).alias("spi"),
        score_status(score, rainfall).alias("status"),
    ]


def score_against_normals(monthly: DataFrame, rain_normals: DataFrame) -> DataFrame:
    """Add spi and status to monthly area totals, using a precomputed climatology."""
    return _with_score(with_rain_normals(monthly, rain_normals)).select(
        *monthly.columns, *_spi_and_status()
    )


def score_series(
    monthly: DataFrame,
    series_key: Sequence[str] = ("aoi_id",),
    period: Period = SCORED_PERIOD,
    baseline: Period = RAIN_BASELINE,
) -> DataFrame:
    """Score the period's monthly totals against the baseline years of the same series, in a single pass."""
    months_in_range = monthly.where(
        period.spanning(baseline).meets_month("month_start")
    )
    normals_window = Window.partitionBy(*series_key, F.month("month_start"))
    with_normals = with_inline_normals(
        months_in_range, normals_window, baseline.meets_month("month_start")
    )
    scored = _with_score(with_normals.where(period.meets_month("month_start")))
    return scored.select(*series_key, "month_start", "tp", *_spi_and_status())


def rolling_totals(monthly: DataFrame, spans: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Sum each area's rainfall over trailing windows of ``span_months``, dropping windows with missing months."""
    area_window = Window.partitionBy("aoi_id").orderBy(
        month_index(F.col("month_start"))
    )

    def rolling_sum(span: int) -> Column:
        span_window = area_window.rangeBetween(1 - span, Window.currentRow)
        return F.when(
            F.count("*").over(span_window) == span, F.sum("tp").over(span_window)
        )

    return (
        monthly.withColumn(
            "totals",
            F.map_from_arrays(F.lit(list(spans)), F.array(*map(rolling_sum, spans))),
        )
        .select(*AREA_MONTH_KEY, F.explode("totals").alias("span_months", "tp"))
        .where("tp IS NOT NULL")
    )


def forecast_scores(
    forecast_months: DataFrame, period: Period = SCORED_PERIOD
) -> DataFrame:
    """Score the six lead months after each run's first month against the baseline runs. ``lead_no`` is 1-based."""
    lead_months = with_inline_forecast_normals(
        forecast_months.where("month_rank > 1")
    ).where(period.holds("init_date"))
    lead_no = (F.col("month_rank") - 1).alias("lead_no")
    return _with_score(lead_months).select(
        *AREA_RUN_KEY, lead_no, "valid_month", "tp", *_spi_and_status()
    )


def blended_scores(
    monthly: DataFrame,
    forecast_months: DataFrame,
    rain_normals: DataFrame,
    period: Period = SCORED_PERIOD,
) -> DataFrame:
    """Score each run's first month as the mean of its forecast score and its observed early-month score."""
    first_months = with_inline_forecast_normals(
        forecast_months.where("month_rank = 1")
    ).where(period.holds("init_date"))
    observed = monthly.where(period.meets_month("month_start")).withColumnRenamed(
        "month_start", "valid_month"
    )
    joined = (
        _with_score(first_months)
        .withColumnsRenamed({"tp": "forecast_tp", "score": "forecast_score"})
        .join(observed, ["aoi_id", "valid_month"], "left")
        .fillna({"first12_tp": 0.0})
    )
    return (
        with_rain_normals(joined, rain_normals, "init_date")
        .withColumn("score", _blended_score())
        .select(
            *AREA_RUN_KEY, "forecast_tp", "first12_tp", *_spi_and_status("forecast_tp")
        )
    )


def _value_at_rank(month_rank: int, column: str) -> Column:
    return F.max(F.when(F.col("month_rank") == month_rank, F.col(column)))


def _outlook_columns() -> list[Column]:
    """Return aggregates that pivot a run's scored months into first-month blend inputs and the six lead scores."""
    leads = (
        _value_at_rank(lead_no + 1, "spi").alias(name)
        for lead_no, name in LEADS.items()
    )
    return [
        _value_at_rank(1, "tp").alias("forecast_tp"),
        _value_at_rank(1, "score").alias("forecast_score"),
        *leads,
    ]


def _build_outlooks(
    rain_months: DataFrame, forecast_months: DataFrame, forecast_normals: DataFrame
) -> DataFrame:
    """Build one row per area and forecast start date, with the six lead scores and the blended score's inputs."""
    early_month_rain = rain_months.select(
        "aoi_id",
        F.col("month_start").alias("current_month"),
        F.slice("daily", 1, EARLY_DAYS).alias("early_daily"),
    )
    return (
        _with_score(with_forecast_normals(forecast_months, forecast_normals))
        .withColumn("spi", sanitise_score(F.col("score"), F.col("tp")))
        .groupBy("aoi_id", F.col("init_date").alias("month_start"))
        .agg(F.min("valid_month").alias("current_month"), *_outlook_columns())
        .join(early_month_rain, ["aoi_id", "current_month"], "left")
    )


def build_scoring_inputs(
    rain_months: DataFrame,
    forecast_months: DataFrame,
    rain_normals: DataFrame,
    forecast_normals: DataFrame,
) -> DataFrame:
    """Build, per area and month, the rain event inputs that do not depend on a run's date range."""
    observed = with_rain_normals(
        rain_months.select(*AREA_MONTH_KEY, "daily", "reported"), rain_normals
    )
    return observed.join(
        _build_outlooks(rain_months, forecast_months, forecast_normals),
        AREA_MONTH_KEY,
        "left",
    )


def _clip_to_run_windows(run_months: DataFrame) -> DataFrame:
    """Keep months with a reported day in their run's date range, and sum tp and first12_tp over the days in range."""

    def to_day_number(date_col: str, month_col: str) -> Column:
        return F.datediff(date_col, month_col) + 1

    from_day = F.col("from_day")
    to_day = F.col("to_day")
    last_early_day = F.least(
        to_day_number("last_date", "current_month"), F.lit(EARLY_DAYS)
    )
    return (
        run_months.where(
            "month_start <= last_date AND last_day(month_start) >= first_date"
        )
        .withColumn(
            "from_day",
            clamp(to_day_number("first_date", "month_start"), 1, MAX_DAYS_PER_MONTH),
        )
        .withColumn(
            "to_day",
            clamp(to_day_number("last_date", "month_start"), 1, MAX_DAYS_PER_MONTH),
        )
        .where(
            F.col("reported").bitwiseAND(bit_mask(to_day) - bit_mask(from_day - 1)) != 0
        )
        .withColumn("tp", sum_of_days(F.col("daily"), from_day, to_day))
        .withColumn("first12_tp", sum_of_days(F.col("early_daily"), 1, last_early_day))
    )


def score_runs(run_months: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute rain events for a batch of runs: one row per run and month with a reported day in its date range.

    ``run_months`` holds each run's first_date, last_date and list of ``outputs``, joined to its area's rows from
    ``build_scoring_inputs``, so each month's 31 daily values only need clipping to the run's date range.
    """
    is_requested = {output: F.array_contains("outputs", output) for output in OUTPUTS}
    forecast_tp = F.col("forecast_tp")
    has_forecast = forecast_tp.isNotNull() & (
        F.col("month_start") >= F.col("first_date")
    )
    scored = _clip_to_run_windows(run_months).withColumns(
        {"own_score": _row_score(), "mixed_score": _blended_score()}
    )
    return scored.select(
        *passthrough_cols,
        "aoi_id",
        F.col("month_start").alias("event_date"),
        F.when(
            is_requested[OBSERVED], sanitise_score(F.col("own_score"), F.col("tp"))
        ).alias("observed"),
        F.when(
            is_requested[BLENDED] & has_forecast,
            sanitise_score(F.col("mixed_score"), forecast_tp),
        ).alias("blended"),
        *(
            F.when(is_requested[FORECAST] & has_forecast, F.col(lead)).alias(lead)
            for lead in LEADS.values()
        ),
    )


def window_totals(rain_months: DataFrame, period: Period) -> DataFrame:
    """Compute the monthly totals tp and first12_tp over the days within the period."""
    period_cols = {"first_date": F.lit(period.first), "last_date": F.lit(period.last)}
    early_month_cols = {
        "current_month": F.col("month_start"),
        "early_daily": F.col("daily"),
    }
    return _clip_to_run_windows(
        rain_months.withColumns(period_cols | early_month_cols)
    ).select(*AREA_MONTH_KEY, "tp", "first12_tp")


def score_window(
    totals: DataFrame,
    rain_normals: DataFrame,
    forecast_months: DataFrame | None = None,
    forecast_normals: DataFrame | None = None,
) -> DataFrame:
    """Compute all scores per area and ``event_date``, the start of an observed month (``has_rain``) or a forecast.

    An observed month is treated as rank 0 of a run. The inputs, which have only scalar columns, can then be
    unioned and shuffled once by area, with window functions replacing lookup joins. The number of rows
    per area is bounded by the number of dates.
    """
    common_exprs = (
        "aoi_id",
        "event_date",
        "month(event_date) AS month_no",
        "month_rank",
        "valid_month",
        "tp",
    )
    observed = totals.selectExpr(
        "*",
        "month_start AS event_date",
        "0 AS month_rank",
        "month_start AS valid_month",
    )
    input_dfs = [
        observed.selectExpr(*common_exprs, "first12_tp"),
        rain_normals.selectExpr(
            "aoi_id", "month_no", "0 AS month_rank", "tp_mean", "tp_std"
        ),
    ]
    if forecast_months is not None:
        input_dfs.append(
            forecast_months.withColumnRenamed("init_date", "event_date").selectExpr(
                *common_exprs
            )
        )
        input_dfs.append(
            forecast_normals.selectExpr(
                "aoi_id", "init_month AS month_no", "month_rank", "tp_mean", "tp_std"
            )
        )
    normals_window = Window.partitionBy("aoi_id", "month_no", "month_rank")
    month_window = Window.partitionBy("aoi_id", "valid_month")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs)
        .repartition("aoi_id")
        .withColumns(
            {name: F.max(name).over(normals_window) for name in ("tp_mean", "tp_std")}
        )
        .where("event_date IS NOT NULL")
        .withColumns(
            {
                "first12_tp": coalesce_zero(F.max("first12_tp").over(month_window)),
                "score": _row_score(),
            }
        )
        .withColumn("spi", sanitise_score(F.col("score"), F.col("tp")))
        .groupBy("aoi_id", "event_date")
        .agg(
            *(
                _value_at_rank(0, name).alias(name)
                for name in ("tp", "spi", "tp_mean", "tp_std")
            ),
            _value_at_rank(1, "first12_tp").alias("first12_tp"),
            *_outlook_columns(),
        )
        .withColumn("mixed_score", _blended_score())
        .select(
            "aoi_id",
            "event_date",
            F.isnotnull("tp").alias("has_rain"),
            F.isnotnull("forecast_tp").alias("has_forecast"),
            (F.isnotnull("tp_mean") & F.isnotnull("tp_std")).alias("has_baseline"),
            F.col("spi").alias("observed"),
            F.when(
                F.isnotnull("forecast_tp"),
                sanitise_score(F.col("mixed_score"), F.col("forecast_tp")),
            ).alias("blended"),
            *LEADS.values(),
        )
    )


def unmatched_forecast_reason() -> Column:
    """Return the reason why the forecast starting on ``init_date`` has no matching event."""
    return F.when(F.day("init_date") == 1, "no_rain").otherwise("mid_month")


def orphan_forecasts(
    forecast_months: DataFrame, event_months: DataFrame, period: Period
) -> DataFrame:
    """Return each area's forecast runs in the period whose start date matches no event month, with a ``reason``."""
    events = event_months.select("aoi_id", F.col("month_start").alias("init_date"))
    runs = forecast_months.where(
        (F.col("month_rank") == 1) & period.holds("init_date")
    ).select(*AREA_RUN_KEY)
    return runs.join(events, AREA_RUN_KEY, "anti").withColumn(
        "reason", unmatched_forecast_reason()
    )


def build_run_report(
    skip_reasons: DataFrame,
    observed: DataFrame,
    forecast_months: DataFrame,
    period: Period = SCORED_PERIOD,
) -> DataFrame:
    """Report each area's outcome, event counts, and counts of forecasts with no matching event or no baseline."""
    event_counts = observed.groupBy("aoi_id").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("status") == "capped").alias("n_capped"),
        F.count_if(F.isnull("spi")).alias("n_unscored"),
    )
    orphan_runs = orphan_forecasts(forecast_months, observed, period)
    missing_baseline = with_inline_forecast_normals(forecast_months).where(
        period.holds("init_date") & F.isnull("tp_mean")
    )
    outcome = F.coalesce(
        "reason", F.when(F.col("n_events") == 0, "no_rain").otherwise("ok")
    )
    return (
        skip_reasons.join(event_counts, "aoi_id", "left")
        .join(
            orphan_runs.groupBy("aoi_id").agg(F.count("*").alias("n_orphan_runs")),
            "aoi_id",
            "left",
        )
        .join(
            missing_baseline.groupBy("aoi_id").agg(F.count("*").alias("n_no_baseline")),
            "aoi_id",
            "left",
        )
        .fillna(0)
        .withColumn("reason", outcome)
        .withColumnRenamed("reason", "outcome")
    )

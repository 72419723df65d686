"""Detect shuffles in a job's physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

AREA_MEMBER_GROUP_EXCHANGE = re.compile(
    r"Exchange hashpartitioning\(aoi_id#\d+L, init_date#\d+, member_group#"
)
AREA_PERIOD_EXCHANGE = re.compile(
    r"Exchange hashpartitioning\(aoi_id#\d+L, month_start#\d+, days_before#"
)
AREA_REPARTITION_EXCHANGE = re.compile(
    r"Exchange hashpartitioning\(aoi_id#\d+L, init_date#\d+, \d+\), REPARTITION_BY_NUM"
)
AREA_BLOCK_EXCHANGE = re.compile(r"Exchange hashpartitioning\(aoi_id#[^)]*block_id#")


def shuffles_forecast_sums(
    result_df: DataFrame, write_plans: Iterable[str] = ()
) -> bool:
    """Return whether a forecast averaging job shuffles partial sums, for its result or an intermediate table."""
    plan_text = "".join(
        [*write_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert "member_group#" in plan_text
    return bool(AREA_MEMBER_GROUP_EXCHANGE.search(plan_text))


def shuffles_grid_per_zone(
    result_df: DataFrame, write_plans: Iterable[str] = ()
) -> bool:
    """Return whether a grid averaging job shuffles the packed grid rows, or their sums, once per zone."""
    plan_text = "".join(
        [*write_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert "member_group#" in plan_text or "days_before#" in plan_text
    per_zone_patterns = (
        AREA_MEMBER_GROUP_EXCHANGE,
        AREA_PERIOD_EXCHANGE,
        AREA_REPARTITION_EXCHANGE,
        AREA_BLOCK_EXCHANGE,
    )
    return any(pattern.search(plan_text) for pattern in per_zone_patterns)

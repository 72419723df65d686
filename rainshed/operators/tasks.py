"""Parse task queue log entries, summarize task lifecycles, and match attempts to their responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.columns import add_columns_without_inlining, first_matching_name
from rainshed.functions.dates import seconds_between, time_slot
from rainshed.functions.documents import (
    OVERSIZED,
    as_string,
    exceeds_limits,
    member,
    build_object_schema,
    parse_strict,
)

QUEUE_LOG = "task_operations_log"
# Maps each action to the payload field that identifies it. The first field present determines the action.
ACTIONS = {
    "tasked": "taskCreationLog",
    "dispatched": "attemptDispatchLog",
    "responded": "attemptResponseLog",
}
# The queue's attempt limit per task, and its timeout per attempt in seconds.
MAX_ATTEMPTS = 2
ATTEMPT_SECONDS = 1_800


def is_known_action() -> Column:
    """Check whether a log entry records a known task action."""
    return F.col("action").isin(*ACTIONS)


def parse_log_entries(task_logs: DataFrame, log_name: str = QUEUE_LOG) -> DataFrame:
    """Parse task_path, task_name, action and response status from each row of one log. Does not deduplicate.

    The payload is kept only for unrecognized entries, which keeps the later deduplication shuffle small.
    """
    document = F.col("document")
    action_conditions = {
        action: document[field].isNotNull() for action, field in ACTIONS.items()
    }
    error_conditions = {
        OVERSIZED: document.isNull() & exceeds_limits(F.col("payload")),
        "invalid": F.isnull("task_path"),
    }
    return add_columns_without_inlining(
        task_logs.where(F.col("log_name") == log_name),
        document=parse_strict(
            F.col("payload"), build_object_schema("task", *ACTIONS.values())
        ),
        task_path=as_string(document["task"]),
        action=first_matching_name(
            error_conditions | action_conditions, otherwise="unknown"
        ),
    ).select(
        "entry_id",
        "logged_at",
        "task_path",
        "action",
        F.substring_index("task_path", "/", -1).alias("task_name"),
        as_string(member(document[ACTIONS["responded"]], "status")).alias("status"),
        F.when(~is_known_action(), F.col("payload")).alias("payload"),
    )


def summarize_lifecycles(entries: DataFrame) -> DataFrame:
    """Aggregate deduplicated entries into each task's creation time, attempt counts, wait time and state.

    Uses a single aggregation, so reused task names are safe.
    """
    is_creation, is_dispatch, is_response = (
        F.col("action") == action for action in ACTIONS
    )
    created_at, first_dispatched_at = (
        F.min(F.when(condition, F.col("logged_at")))
        for condition in (is_creation, is_dispatch)
    )
    last_response = F.max(
        F.when(is_response, F.struct("logged_at", "entry_id", "status"))
    )
    state_conditions = {
        "succeeded": F.col("last_status") == "OK",
        "failed": F.col("n_responses") >= MAX_ATTEMPTS,
    }
    return (
        entries.where(is_known_action())
        .groupBy("task_path")
        .agg(
            created_at.alias("created_at"),
            F.count_if(is_dispatch).alias("n_dispatches"),
            F.count_if(is_response).alias("n_responses"),
            seconds_between(created_at, first_dispatched_at).alias("wait_seconds"),
            last_response["status"].alias("last_status"),
        )
        .withColumn(
            "task_state", first_matching_name(state_conditions, otherwise="open")
        )
    )


def attempt_entries(entries: DataFrame) -> DataFrame:
    """Select dispatches and responses, adding ``slot``, a time bucket as long as the attempt timeout."""
    slot = time_slot(F.col("logged_at"), ATTEMPT_SECONDS).alias("slot")
    attempts = entries.where(F.col("action").isin("dispatched", "responded"))
    return attempts.select(
        "entry_id", "logged_at", "task_path", "task_name", "action", slot
    )


def match_attempts(entries: DataFrame) -> DataFrame:
    """Match each dispatch in deduplicated ``attempt_entries`` to the task's first response within the timeout.

    This is a forward as-of join. Entries are aggregated to one row per task and timestamp, then sorted within
    their slot together with the next slot's first response. This avoids joining each dispatch to every
    response, and a task name that is reused for months is split into one window partition per slot.
    """
    join_key = ["task_path", "slot", "logged_at"]
    logged_at = F.col("logged_at")
    first_response_id = F.col("answer_id")
    response_id = F.when(F.col("action") == "responded", F.col("entry_id"))
    per_timestamp = entries.groupBy(*join_key).agg(
        F.min(response_id).alias("answer_id")
    )
    next_slot_responses = (
        per_timestamp.where(first_response_id.isNotNull())
        .groupBy("task_path", (F.col("slot") - 1).alias("slot"))
        .agg(
            F.min(logged_at).alias("logged_at"),
            F.min_by(first_response_id, logged_at).alias("answer_id"),
        )
    )
    lookahead_window = Window.partitionBy("task_path", "slot").orderBy(logged_at.desc())
    responded_at = F.min(F.when(first_response_id.isNotNull(), logged_at)).over(
        lookahead_window
    )
    responses = per_timestamp.unionByName(next_slot_responses).select(
        *join_key,
        F.last(first_response_id, ignorenulls=True)
        .over(lookahead_window)
        .alias("response_id"),
        seconds_between(logged_at, responded_at).alias("run_seconds"),
    )
    return (
        entries.where("action = 'dispatched'")
        .join(
            responses.where(F.col("run_seconds") <= ATTEMPT_SECONDS), join_key, "left"
        )
        .select(
            "entry_id",
            "task_path",
            "slot",
            "task_name",
            "logged_at",
            "response_id",
            "run_seconds",
        )
        .withColumnRenamed("logged_at", "dispatched_at")
    )

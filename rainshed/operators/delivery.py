"""Deliver decoded messages to a handler, retrying failures with exponential backoff."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import add_columns_without_inlining, first_matching_name
from rainshed.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from rainshed.functions.numbers import coalesce_zero
from rainshed.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes one payload as a JSON string and raises if it cannot be processed.
Handler = Callable[[str], object]
# Returns whether the handler is known to be unavailable at a timestamp, so the call can be skipped.
Downtime = Callable[[Column], Column]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per message, with a backoff that doubles from ``min_delay`` up to ``max_delay`` seconds."""

    attempts: int = 5
    min_delay: int = 10
    max_delay: int = 300

    def __post_init__(self) -> None:
        if self.attempts < 1 or not 0 <= self.min_delay <= self.max_delay:
            raise ValueError(
                "A message needs at least one attempt, and delays of 0 <= min_delay <= max_delay."
            )

    def offsets(self) -> list[int]:
        """Return each attempt's offset from the first attempt, in seconds."""
        delays = (
            min(self.min_delay << retry_index, self.max_delay)
            for retry_index in range(self.attempts - 1)
        )
        return list(accumulate(delays, initial=0))


def in_maintenance(instant: Column) -> Column:
    """Check whether a timestamp is in a maintenance window: the first two minutes of any hour, or 06:00-06:10 UTC."""
    second_of_day = F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY)
    return (second_of_day % SECONDS_PER_HOUR < 120) | (
        second_of_day - 6 * SECONDS_PER_HOUR
    ).between(0, 599)


def _attempt_schedule(policy: RetryPolicy, downtime: Downtime | None) -> Column:
    """Build a message's remaining attempts, each with a failure reason known before calling the handler, or 'ok'."""
    offsets = F.lit(policy.offsets()).cast("array<bigint>")
    next_attempt_no = F.col("attempt_no")

    def schedule_attempt(attempt_no: Column) -> Column:
        wait = coalesce_zero(
            F.get(offsets, attempt_no - 1) - F.get(offsets, next_attempt_no - 1)
        )
        due_at = F.timestamp_micros(F.unix_micros("due_at") + wait * MICROS_PER_SECOND)
        reason = (
            F.when(downtime(due_at), "unavailable").otherwise(F.col("reason"))
            if downtime
            else F.col("reason")
        )
        return F.struct(
            attempt_no.alias("attempt_no"),
            due_at.alias("due_at"),
            reason.alias("reason"),
        )

    return F.transform(
        F.sequence(
            next_attempt_no, F.greatest(next_attempt_no, F.lit(policy.attempts))
        ),
        schedule_attempt,
    )


def _call_with_retries(
    handler: Handler, payload: str | None, max_attempts: int
) -> dict:
    error = None
    for n_failures in range(max_attempts):
        try:
            handler(payload)
        except Exception as exc:
            error = repr(exc)
        else:
            return {"n_failures": n_failures, "error": None}
    return {"n_failures": max_attempts, "error": error}


def _handler_result(handler: Handler | None, max_attempts: Column) -> Column:
    """Call the handler until it succeeds or reaches ``max_attempts``; return ``n_failures`` and the final ``error``."""
    if handler is None:
        return F.struct(
            F.lit(0).alias("n_failures"), F.lit(None).cast("string").alias("error")
        )

    @F.arrow_udf("struct<n_failures: int, error: string>")
    def process_batch(payloads: pa.Array, limits: pa.Array) -> pa.Array:
        outcomes = [
            _call_with_retries(handler, *message)
            for message in zip(payloads.to_pylist(), limits.to_pylist())
        ]
        return pa.array(
            outcomes, pa.struct({"n_failures": pa.int32(), "error": pa.string()})
        )

    return process_batch.asNondeterministic()("payload", max_attempts)


def deliver(
    messages: DataFrame,
    policy: RetryPolicy,
    handler: Handler | None,
    downtime: Downtime | None = None,
    wait: bool = True,
) -> DataFrame:
    """Deliver each message, starting from attempt ``attempt_no`` (due at ``due_at``) and retrying as needed.

    With ``wait``, attempts that are due later are deferred, and ``attempt_no`` and ``due_at`` identify the next one.
    Adds the ``history`` of the attempts made, their total count as ``attempts``, and the last ``route``,
    ``reason`` and ``error``. An attempt in which the handler raises has the reason 'handler'.
    """
    due_attempts = F.col("ready")
    eligible_attempts = F.col("chances")
    success_no = F.col("success_no")

    def with_outcome(attempt: Column) -> Column:
        is_accepted = attempt.attempt_no.eqNullSafe(success_no)
        reason = F.when((attempt.reason == "ok") & ~is_accepted, "handler").otherwise(
            attempt.reason
        )
        route = first_matching_name(
            {
                "accepted": is_accepted,
                "dead_letter": attempt.attempt_no >= policy.attempts,
            },
            "retry",
        )
        return attempt.withField("reason", reason).withField("route", route)

    scheduled = add_columns_without_inlining(
        messages,
        schedule=_attempt_schedule(policy, downtime),
        ready=(
            F.filter("schedule", lambda attempt: attempt.due_at <= F.col("due_at"))
            if wait
            else F.col("schedule")
        ),
        chances=F.filter(
            due_attempts, lambda attempt: attempt.reason == "ok"
        ).attempt_no,
    )
    attempted = add_columns_without_inlining(
        scheduled.withColumn(
            "calls", _handler_result(handler, F.size(eligible_attempts))
        ),
        success_no=F.get(eligible_attempts, "calls.n_failures"),
        history=F.transform(
            F.filter(
                due_attempts,
                lambda x: success_no.isNull() | (x.attempt_no <= success_no),
            ),
            with_outcome,
        ),
    )
    last_attempt = F.element_at("history", -1)
    return attempted.select(
        *messages.drop("reason", "attempt_no", "due_at").columns,
        "history",
        "calls.error",
        last_attempt.reason.alias("reason"),
        last_attempt.route.alias("route"),
        last_attempt.attempt_no.alias("attempts"),
        (last_attempt.attempt_no + 1).alias("attempt_no"),
        F.get("schedule", F.size(due_attempts)).due_at.alias("due_at"),
    )

"""Match task dispatches with their responses as log entries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainshed.functions.dates import utc_date
from rainshed.operators import tasks
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction
from rainshed.streaming.sink import start_stream

_TASK_SLOT_KEY = ["task_path", "slot"]
ATTEMPT_ENTRIES = Table("attempt_entries", key=("entry_id",), partition_by=("log_day",))
ATTEMPTS = Table("attempts", key=tuple(_TASK_SLOT_KEY), partition_by=("log_day",))


def _with_log_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "log_day", utc_date(F.timestamp_seconds(F.col("slot") * tasks.ATTEMPT_SECONDS))
    )


def _neighbouring_slots(
    entries: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    slots = F.explode(
        F.sequence(F.col("slot") + start_offset, F.col("slot") + end_offset)
    )
    return _with_log_day(entries.select("task_path", slots.alias("slot")).distinct())


def _rematch_attempts(change: Transaction, batch: DataFrame) -> None:
    """Rematch dispatches in each new entry's time slot and the previous one. Matching looks ahead one slot."""
    new_entries = change.stage(change.unseen(ATTEMPT_ENTRIES, batch.distinct()))
    affected_slots = _neighbouring_slots(new_entries, -1, 0)
    lookup_slots = _neighbouring_slots(new_entries, -1, 1)
    stored_entries = change.stored_near(ATTEMPT_ENTRIES, lookup_slots).join(
        lookup_slots, _TASK_SLOT_KEY, "semi"
    )
    attempts = tasks.match_attempts(
        new_entries.unionByName(stored_entries, allowMissingColumns=True)
    )
    change.append(ATTEMPT_ENTRIES, new_entries)
    change.upsert(
        ATTEMPTS,
        _with_log_day(attempts.join(affected_slots, _TASK_SLOT_KEY, "semi")),
        scope=affected_slots,
    )


def start_attempts(
    inputs: Inputs,
    store: Store,
    log_name: str = tasks.QUEUE_LOG,
    every: str | None = None,
) -> StreamingQuery:
    """Start matching each dispatch with its response, regardless of arrival order or lateness."""
    entries = tasks.attempt_entries(
        tasks.parse_log_entries(inputs.stream("task_logs"), log_name)
    )
    return start_stream(
        "task_attempts", _with_log_day(entries), store, _rematch_attempts, every
    )


def attempts_so_far(store: Store) -> DataFrame:
    """Return every recorded dispatch, with its response and run time where available."""
    return store.read(ATTEMPTS).select(
        "entry_id", "task_name", "dispatched_at", "response_id", "run_seconds"
    )

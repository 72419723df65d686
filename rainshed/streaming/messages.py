"""Streaming ingestion of push messages, with redelivery and hourly health metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainshed.functions.dates import utc_date, utc_hour, utc_month
from rainshed.functions.numbers import sum_or_zero
from rainshed.operators.delivery import Downtime, Handler, RetryPolicy, deliver
from rainshed.operators.messages import SUBSCRIBED_TYPE, decode, is_subscribed
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction
from rainshed.streaming.sink import start_stream

# A redelivery shares the original's timestamp, so deduplication reads only that day's partition.
ACCEPTED = Table(
    "accepted_messages", key=("message_id",), partition_by=("published_day",)
)
DEAD_LETTERS = Table(
    "dead_letters", key=("message_id",), partition_by=("published_day",)
)
WAITING = Table(
    "waiting_messages", key=("message_id",), partition_by=("published_day",)
)
DELIVERY_ATTEMPTS = Table("delivery_attempts")
COUNTED_MESSAGES = Table(
    "counted_messages", key=("message_id",), partition_by=("published_day",)
)
MESSAGE_RATES = Table(
    "message_rates", key=("hour_start",), partition_by=("rate_month",)
)
_MESSAGE_COLUMNS = ["message_id", "published_at", "published_day"]


def _read_message_stream(inputs: Inputs) -> DataFrame:
    return inputs.stream("push_messages").withColumn(
        "published_day", utc_date(F.col("published_at"))
    )


def _read_subscribed_messages(inputs: Inputs, message_type: str) -> DataFrame:
    return (
        _read_message_stream(inputs)
        .where(is_subscribed(message_type))
        .select(*_MESSAGE_COLUMNS, "body")
    )


def _filter_unrouted(change: Transaction, batch: DataFrame) -> DataFrame:
    return change.unseen(
        WAITING, change.unseen(DEAD_LETTERS, change.unseen(ACCEPTED, batch.distinct()))
    )


def _select_accepted(routed: DataFrame) -> DataFrame:
    return routed.where("route = 'accepted'").select(
        *_MESSAGE_COLUMNS, "reason", "payload", "payload_kind", "msg", "attempts"
    )


def _select_dead_letters(routed: DataFrame) -> DataFrame:
    return routed.where("route = 'dead_letter'").select(
        *_MESSAGE_COLUMNS, "body", "reason", "msg", "attempts", "error"
    )


def start_intake(
    inputs: Inputs,
    store: Store,
    message_type: str = SUBSCRIBED_TYPE,
    handler: Handler | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Route each subscribed message once to the accepted table or the dead-letter table.

    Decoding errors are deterministic, so they are not retried. With a ``handler``, delegate to ``start_redelivery``.
    """
    if handler:
        return start_redelivery(inputs, store, message_type, handler, every=every)
    route = F.when(F.col("reason") == "ok", "accepted").otherwise("dead_letter")
    delivery_columns = {
        "route": route,
        "attempts": F.lit(1),
        "error": F.lit(None).cast("string"),
    }

    def route_batch(change: Transaction, batch: DataFrame) -> None:
        routed = change.stage(decode(_filter_unrouted(change, batch))).withColumns(
            delivery_columns
        )
        change.append(ACCEPTED, _select_accepted(routed))
        change.append(DEAD_LETTERS, _select_dead_letters(routed))

    return start_stream(
        "message_intake",
        _read_subscribed_messages(inputs, message_type),
        store,
        route_batch,
        every,
    )


def start_redelivery(
    inputs: Inputs,
    store: Store,
    message_type: str = SUBSCRIBED_TYPE,
    handler: Handler | None = None,
    retries: RetryPolicy = RetryPolicy(),
    downtime: Downtime | None = None,
    event_time: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Deliver each subscribed message, retry failures with backoff, and record every attempt.

    Failed messages are persisted to a table, so they survive restarts and do not block others, and are retried in
    the first micro-batch after their backoff. With ``event_time`` there is no waiting: attempt times are derived from
    ``published_at``, which replays an archive against a known ``downtime``. The ``handler`` runs on the executors
    and may receive a payload more than once if a task is lost.
    """

    def deliver_batch(change: Transaction, batch: DataFrame) -> None:
        now = F.lit(datetime.now(UTC))
        new_messages = _filter_unrouted(change, batch.where("message_id IS NOT NULL"))
        due = new_messages.withColumns(
            {"attempt_no": F.lit(1), "due_at": F.col("published_at")}
        )
        if store.has(WAITING):
            due = due.unionByName(store.read(WAITING).where(F.col("due_at") <= now))
        due = due if event_time else due.withColumn("due_at", now)
        routed = change.stage(
            deliver(decode(due), retries, handler, downtime, wait=not event_time)
        )
        if not (store.has(DELIVERY_ATTEMPTS) and routed.isEmpty()):
            change.append(
                DELIVERY_ATTEMPTS, routed.select("message_id", F.inline("history"))
            )
            change.append(ACCEPTED, _select_accepted(routed))
            change.append(DEAD_LETTERS, _select_dead_letters(routed))
            change.upsert(
                WAITING,
                routed.where("route = 'retry'").select(*due.columns),
                scope=routed,
            )

    messages = _read_subscribed_messages(inputs, message_type)
    if event_time:
        return start_stream("message_replay", messages, store, deliver_batch, every)
    # Spark runs a micro-batch only for new rows, so emit an empty heartbeat row per trigger to process pending retries.
    ticks = (
        inputs.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .select()
    )
    return start_stream(
        "message_redelivery",
        messages.unionByName(ticks, allowMissingColumns=True),
        store,
        deliver_batch,
        every,
    )


def replay_dead_letters(store: Store, handler: Handler | None = None) -> DataFrame:
    """Retry each dead letter once, for example after a handler fix, and return those that still fail."""
    retry_columns = (F.col("attempts") + 1).alias("attempt_no"), F.lit(
        datetime.now(UTC)
    ).alias("due_at")
    with store.transaction() as change:
        dead_letters = store.read(DEAD_LETTERS).select(
            *_MESSAGE_COLUMNS, "body", *retry_columns
        )
        routed = change.stage(
            deliver(decode(dead_letters), RetryPolicy(attempts=1), handler)
        )
        change.append(
            DELIVERY_ATTEMPTS, routed.select("message_id", F.inline("history"))
        )
        change.append(ACCEPTED, _select_accepted(routed))
        change.upsert(DEAD_LETTERS, _select_dead_letters(routed), scope=dead_letters)
    return store.read(DEAD_LETTERS)


def routed_messages(store: Store) -> DataFrame:
    """Return the union of accepted and dead-lettered messages, with each message's ``route``."""
    accepted, dead_letters = (
        store.read(table).select(
            "message_id", "published_at", F.lit(route).alias("route"), "reason", "msg"
        )
        for table, route in ((ACCEPTED, "accepted"), (DEAD_LETTERS, "dead_letter"))
    )
    return accepted.union(dead_letters)


def _update_message_rates(change: Transaction, batch: DataFrame) -> None:
    deliveries = change.stage(
        batch.groupBy(*batch.columns).agg(F.count("*").alias("n_deliveries"))
    )
    new_messages = change.unseen(COUNTED_MESSAGES, deliveries)
    subscribed = F.col("subscribed")
    is_valid = F.col("reason") == "ok"
    message_counts = new_messages.groupBy("hour_start").agg(
        F.count("*").alias("n_messages"),
        F.count_if(subscribed & is_valid).alias("n_accepted"),
        F.count_if(subscribed & ~is_valid).alias("n_dead_letter"),
        F.count_if(~subscribed).alias("n_ignored"),
    )
    counts = deliveries.select("hour_start", "n_deliveries").unionByName(
        message_counts, allowMissingColumns=True
    )
    deltas = counts.withColumn("rate_month", utc_month(F.col("hour_start")))
    totals = (
        sum_or_zero(F.col(name)).alias(name)
        for name in counts.drop("hour_start").columns
    )
    rates = (
        deltas.unionByName(change.stored_near(MESSAGE_RATES, deltas))
        .groupBy("hour_start", "rate_month")
        .agg(*totals)
    )
    change.append(COUNTED_MESSAGES, new_messages.select("message_id", "published_day"))
    change.replace_partitions(MESSAGE_RATES, rates)


def start_rates(
    inputs: Inputs,
    store: Store,
    message_type: str = SUBSCRIBED_TYPE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of deliveries and of distinct, accepted, dead-lettered and ignored messages."""
    decoded = decode(_read_message_stream(inputs)).select(
        "message_id",
        "published_day",
        "reason",
        is_subscribed(message_type).alias("subscribed"),
        utc_hour(F.col("published_at")).alias("hour_start"),
    )
    return start_stream("message_rates", decoded, store, _update_message_rates, every)


def hourly_rates(store: Store) -> DataFrame:
    """Return the current hourly message counts."""
    return store.read(MESSAGE_RATES).drop("rate_month")

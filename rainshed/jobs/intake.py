"""Ingest posted events and the task queue log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.dates import utc_month
from rainshed.operators import posts, tasks
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction

LOADED_POSTS = Table("loaded_posts", key=("post_id",), partition_by=("posted_month",))
MERGED_POSTS = Table("merged_posts", key=("post_id",), partition_by=("posted_month",))
REJECTED_POSTS = Table(
    "rejected_posts", key=("post_id",), partition_by=("posted_month",)
)
POSTED_EVENTS = Table("posted_events")
CURRENT_EVENTS = Table(
    "current_events",
    key=("aoi_id", "label", "event_date"),
    partition_by=("event_year",),
)
TASK_ACTIONS = Table(
    "task_actions", key=("entry_id",), partition_by=("log_name", "logged_month")
)
UNPARSED_LOG_ENTRIES = Table(
    "unread_log_entries", key=("entry_id",), partition_by=("log_name", "logged_month")
)


def ingest_new_posts(
    txn: Transaction, tracking_table: Table, raw_posts: DataFrame
) -> DataFrame:
    """Validate and record posts not yet in the tracking table, quarantining rejected ones; return accepted events.

    Duplicates of a post share its timestamp, so only the tracking table's partitions for those months are read.
    """
    with_month = raw_posts.withColumn("posted_month", utc_month(F.col("posted_at")))
    validated = posts.validate_posts(txn.unseen(tracking_table, with_month.distinct()))
    is_rejected = F.col("status") == "rejected"
    validated = txn.stage(
        validated.withColumn("body", F.when(is_rejected, F.col("body")))
    )
    rejected = validated.where(is_rejected).select(
        *with_month.columns, F.col("first_fault").alias("reason")
    )
    txn.append(tracking_table, validated.drop("body", "events", "value_texts"))
    txn.append(REJECTED_POSTS, txn.unseen(REJECTED_POSTS, rejected))
    return posts.accepted_events(validated)


def load_posts(inputs: Inputs, store: Store) -> DataFrame:
    """Append the events of new, fully valid posts; return each post's validation result and inserted event count."""
    with store.transaction() as txn:
        txn.append(
            POSTED_EVENTS,
            ingest_new_posts(txn, LOADED_POSTS, inputs.read("event_posts")),
        )
    inserted_counts = (
        store.read(POSTED_EVENTS)
        .groupBy("post_id")
        .agg(F.count("*").alias("n_inserted"))
    )
    validation_results = store.read(LOADED_POSTS).drop("posted_at", "posted_month")
    return validation_results.join(inserted_counts, "post_id", "left").fillna(
        {"n_inserted": 0}
    )


def merge_posts(inputs: Inputs, store: Store) -> DataFrame:
    """Merge new posts into the current events, keeping the latest per area, label and date; return the table."""
    with store.transaction() as txn:
        new_events = posts.explode_labels(
            ingest_new_posts(txn, MERGED_POSTS, inputs.read("event_posts"))
        )
        new_events = new_events.withColumn("event_year", F.year("event_date"))
        candidates = new_events.unionByName(txn.stored_near(CURRENT_EVENTS, new_events))
        txn.replace_partitions(
            CURRENT_EVENTS,
            posts.keep_latest_per_key(
                candidates, CURRENT_EVENTS.key, posts.POSTING_ORDER
            ),
        )
    current = store.read(CURRENT_EVENTS)
    return current.select(
        *CURRENT_EVENTS.key,
        "post_id",
        "event_no",
        "amount",
        F.col("n_events").alias("n_versions"),
    )


def read_task_log(
    inputs: Inputs, store: Store, log_name: str = tasks.QUEUE_LOG
) -> DataFrame:
    """Parse and store a log's entries, quarantining those that can't be parsed; return all its stored entries."""
    entries = (
        tasks.parse_log_entries(inputs.read("task_logs"), log_name)
        .distinct()
        .withColumn("log_name", F.lit(log_name))
    )
    with store.transaction() as txn:
        entries = txn.stage(
            entries.withColumn("logged_month", utc_month(F.col("logged_at")))
        )
        for table, df in (
            (TASK_ACTIONS, entries.where(tasks.is_known_action()).drop("payload")),
            (
                UNPARSED_LOG_ENTRIES,
                entries.where(~tasks.is_known_action()).drop("status"),
            ),
        ):
            txn.append(table, txn.unseen(table, df))
    stored = store.read(TASK_ACTIONS).unionByName(
        store.read(UNPARSED_LOG_ENTRIES), allowMissingColumns=True
    )
    return stored.where(F.col("log_name") == log_name).select(
        "entry_id", "logged_at", "task_name", "action"
    )

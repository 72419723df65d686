"""Queries on the data the service ingests: posted events, push messages and the task log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.jobs import intake
from rainshed.operators import delivery, messages, posts, tasks
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store
from rainshed.streaming import area_state
from rainshed.streaming import messages as live_messages
from rainshed.streaming import tasks as live_tasks


def _load_validated_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.validate_posts(Inputs(spark, folder).read("event_posts").distinct())


def event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posted event's validation result, with normalized fields for valid events."""
    return posts.explode_validated_events(_load_validated_posts(spark, folder))


def event_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each post atomically and return its load status."""
    return intake.load_posts(Inputs(spark, folder), Store.scratch(spark))


def event_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert events and return the latest per area, label and date. Reruns overwrite earlier values."""
    return intake.merge_posts(Inputs(spark, folder), Store.scratch(spark))


def event_coverage_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of areas and area-days for each product, per year and overall."""
    return posts.estimate_coverage(
        posts.explode_labels(
            posts.accepted_events(_load_validated_posts(spark, folder))
        )
    )


def stream_latest_area_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all posts and return the latest value per area and product."""
    store = Store.scratch(spark)
    area_state.start_area_state(Inputs(spark, folder), store).awaitTermination()
    return area_state.area_state(store)


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived message's validation result and decoded payload, regardless of subscription."""
    decoded = messages.decode(Inputs(spark, folder).read("push_messages"))
    return decoded.select("message_id", "reason", "payload_kind", "msg").distinct()


def message_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the intake stream over all deliveries and return where each subscribed message was routed."""
    store = Store.scratch(spark)
    live_messages.start_intake(Inputs(spark, folder), store).awaitTermination()
    return live_messages.routed_messages(store)


def stream_message_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return all delivery attempts for subscribed messages, simulating handler downtime in maintenance windows."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark)
    live_messages.start_redelivery(
        inputs, store, downtime=delivery.in_maintenance, event_time=True
    ).awaitTermination()
    return store.read(live_messages.DELIVERY_ATTEMPTS)


def stream_message_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and return hourly traffic, redelivery and dead-letter counts."""
    store = Store.scratch(spark)
    live_messages.start_rates(Inputs(spark, folder), store).awaitTermination()
    return live_messages.hourly_rates(store)


def task_log_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the task and action from each task queue log entry."""
    return intake.read_task_log(Inputs(spark, folder), Store.scratch(spark))


def task_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each task's lifecycle from creation to last response."""
    return tasks.summarize_lifecycles(
        tasks.parse_log_entries(Inputs(spark, folder).read("task_logs"))
        .drop("payload")
        .distinct()
    )


def stream_task_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full task log and return each dispatch with its response."""
    store = Store.scratch(spark)
    live_tasks.start_attempts(Inputs(spark, folder), store).awaitTermination()
    return live_tasks.attempts_so_far(store)
